-- Net charges per location and billing system (DuckDB dialect).
WITH {current_lines}
SELECT dep.location_epic_id AS LocationEpicId, c.billing_system_type AS BillingSystemType,
       min(dep.location_name) AS LocationName, CAST(sum(c.amount) AS DECIMAL(28, 2)) AS NetAmount,
       count(DISTINCT c.service_department_key) AS Departments,
       count(DISTINCT c.encounter_key) FILTER (WHERE c.encounter_key > 0) AS Encounters
FROM cur_charges c JOIN department_dim dep ON dep.department_key = c.service_department_key
GROUP BY ALL
