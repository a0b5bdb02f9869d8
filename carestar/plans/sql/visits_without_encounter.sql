-- Visit rows without an encounter row (DuckDB dialect).
SELECT encounter_key, appointment_date_key, department_key, primary_visit_provider_durable_key, encounter_type
FROM visit_fact v WHERE NOT EXISTS (SELECT 1 FROM encounter_fact e WHERE e.encounter_key = v.encounter_key)
