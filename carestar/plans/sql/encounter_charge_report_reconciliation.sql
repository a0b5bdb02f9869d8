-- Every current charge line of the report's window and area, with what became of it (DuckDB dialect).
WITH {report_inputs},
lines AS (
    SELECT t.* FROM cur_tx t, bounds b
    WHERE t.transaction_type = 'Charge'
      AND t.service_date_key BETWEEN b.lo AND b.hi
      AND t.department_key IN (SELECT department_key FROM department_dim WHERE service_area_epic_id = '10')
),
appointments AS (
    SELECT v.encounter_key, v.primary_visit_provider_durable_key AS provider, v.department_key AS department
    FROM eligible_visits v JOIN appointment_statuses a ON a.AppointmentProfileKey = v.appointment_profile_key
    UNION ALL
    SELECT encounter_key, provider_durable_key, department_key FROM non_visit_encounters
),
members AS (
    SELECT l.*, p.encounter_key IS NOT NULL AS reportable,
           l.encounter_key > 0 AND EXISTS (SELECT 1 FROM encounter_fact e WHERE e.encounter_key = l.encounter_key) AS has_encounter,
           (SELECT count(*) FROM current_providers x WHERE x.ProviderDurableKey = l.service_provider_durable_key)
             * (SELECT count(*) FROM current_providers x WHERE x.ProviderDurableKey = l.billing_provider_durable_key)
             * (SELECT count(*) FROM current_providers x WHERE x.ProviderDurableKey = p.provider) AS providers,
           (SELECT count(*) FROM service_departments x WHERE x.ServiceDepartmentKey = l.service_department_key)
             * (SELECT count(*) FROM service_departments x WHERE x.ServiceDepartmentKey = p.department) AS departments,
           (SELECT count(*) FROM current_patients x WHERE x.DurableKey = l.patient_durable_key) AS patients,
           coalesce(l.billing_system_type IN ('Professional', 'Hospital'), false) AS billed
    FROM lines l LEFT JOIN appointments p ON p.encounter_key = l.encounter_key
)
SELECT
    billing_transaction_key, encounter_key, billing_system_type, amount,
    CASE WHEN NOT coalesce(has_encounter, false) THEN 'no encounter'
         WHEN NOT reportable THEN 'not reportable'
         WHEN providers = 0 THEN 'no provider'
         WHEN departments = 0 THEN 'no department'
         WHEN patients = 0 THEN 'no patient'
         WHEN NOT billed THEN 'other system'
         ELSE 'reported' END AS Outcome,
    CAST(CASE WHEN has_encounter AND reportable AND billed THEN providers * departments * patients ELSE 0 END AS BIGINT) AS ReportRows
FROM members
