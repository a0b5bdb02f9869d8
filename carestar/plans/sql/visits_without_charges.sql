-- Completed visits with no current charge line (DuckDB dialect).
WITH {current_lines}
SELECT v.encounter_key, v.appointment_date_key, v.department_key, v.primary_visit_provider_durable_key,
       v.encounter_type, v.visit_type
FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
WHERE v.count = 1 AND p.appointment_status IN ('Completed', 'Arrived')
  AND NOT EXISTS (SELECT 1 FROM cur_charges c WHERE c.encounter_key = v.encounter_key)
