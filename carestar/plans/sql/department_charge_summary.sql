-- Professional, hospital and other net charges per service department (DuckDB dialect).
WITH {current_lines}
SELECT c.service_department_key AS ServiceDepartmentKey, any_value(dep.department_name) AS DepartmentName,
       CAST(coalesce(sum(amount) FILTER (WHERE billing_system_type = 'Professional'), 0) AS DECIMAL(28, 2)) AS PBNetAmount,
       CAST(coalesce(sum(amount) FILTER (WHERE billing_system_type = 'Hospital'), 0) AS DECIMAL(28, 2)) AS HBNetAmount,
       CAST(coalesce(sum(amount) FILTER (WHERE billing_system_type IS NULL OR billing_system_type NOT IN ('Professional', 'Hospital')), 0) AS DECIMAL(28, 2)) AS OtherNetAmount,
       count(DISTINCT c.patient_durable_key) FILTER (WHERE c.patient_durable_key > 0) AS Patients,
       count(DISTINCT c.encounter_key) FILTER (WHERE c.encounter_key > 0) AS Encounters
FROM cur_charges c LEFT JOIN department_dim dep ON dep.department_key = c.service_department_key
GROUP BY c.service_department_key
