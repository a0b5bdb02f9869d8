-- Net charges per service month, area and billing system (DuckDB dialect).
WITH {current_lines}
SELECT d.year_month AS YearMonth, dep.service_area_epic_id AS ServiceAreaEpicId, c.billing_system_type AS BillingSystemType,
       CAST(sum(c.amount) AS DECIMAL(28, 2)) AS NetAmount, count(*) AS Lines,
       count(*) FILTER (WHERE c.amount <> 0) AS NonZeroLines,
       CAST(sum(c.billing_procedure_quantity) AS BIGINT) AS Quantity,
       count(DISTINCT c.encounter_key) FILTER (WHERE c.encounter_key > 0) AS Encounters
FROM cur_charges c JOIN dated d ON d.date_key = c.service_date_key
LEFT JOIN department_dim dep ON dep.department_key = c.department_key
GROUP BY ALL
