-- Net charges per area and week with the change from the week before (DuckDB dialect).
WITH {current_lines},
weekly AS (
    SELECT dep.service_area_epic_id AS ServiceAreaEpicId,
           CAST(date_trunc('week', d.date_value) AS DATE) AS WeekStart,
           CAST(sum(c.amount) AS DECIMAL(28, 2)) AS NetAmount
    FROM cur_charges c JOIN dated d ON d.date_key = c.service_date_key
    LEFT JOIN department_dim dep ON dep.department_key = c.department_key
    GROUP BY ALL
)
SELECT w.ServiceAreaEpicId, w.WeekStart, w.NetAmount, p.NetAmount AS PrevNetAmount,
       CAST(w.NetAmount - p.NetAmount AS DECIMAL(29, 2)) AS Change
FROM weekly w LEFT JOIN weekly p
  ON p.ServiceAreaEpicId IS NOT DISTINCT FROM w.ServiceAreaEpicId AND p.WeekStart = w.WeekStart - INTERVAL 7 DAY
