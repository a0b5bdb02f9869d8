-- Eligible visits whose provider, patient or department join would not match exactly once (DuckDB dialect).
WITH {report_inputs}
SELECT * FROM (
    SELECT v.encounter_key, 'provider' AS Role,
           (SELECT count(*) FROM current_providers p WHERE p.ProviderDurableKey = v.primary_visit_provider_durable_key) AS Matches
    FROM eligible_visits v
    UNION ALL
    SELECT v.encounter_key, 'patient',
           (SELECT count(*) FROM current_patients p WHERE p.DurableKey = v.patient_durable_key)
    FROM eligible_visits v
    UNION ALL
    SELECT v.encounter_key, 'department',
           (SELECT count(*) FROM service_departments d WHERE d.ServiceDepartmentKey = v.department_key)
    FROM eligible_visits v
) WHERE Matches <> 1
