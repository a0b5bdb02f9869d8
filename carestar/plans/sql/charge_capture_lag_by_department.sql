-- Days from completed visits to their first posted charge line, per department (DuckDB dialect).
WITH {current_lines},
first_posted AS (SELECT encounter_key, CAST(min(posted_at) AS DATE) AS posted FROM cur_charges GROUP BY encounter_key),
done AS (
    SELECT v.department_key, f.posted, f.posted - d.date_value AS lag
    FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
    LEFT JOIN first_posted f ON f.encounter_key = v.encounter_key LEFT JOIN dated d ON d.date_key = v.appointment_date_key
    WHERE v.count = 1 AND p.appointment_status IN ('Completed', 'Arrived')
)
SELECT department_key AS DepartmentKey, count(*) AS CompletedVisits, count(*) FILTER (WHERE posted IS NULL) AS UnchargedVisits,
       avg(lag) AS AvgLagDays, quantile_disc(lag, 0.5) AS MedianLagDays, max(lag) AS MaxLagDays
FROM done GROUP BY department_key
