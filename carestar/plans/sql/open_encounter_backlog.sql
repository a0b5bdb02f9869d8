-- Open visits that took place, per provider (DuckDB dialect).
SELECT v.primary_visit_provider_durable_key AS ProviderDurableKey, count(*) AS OpenEncounters,
       min(v.appointment_date_key) AS OldestAppointmentDateKey
FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
WHERE v.count = 1 AND p.appointment_status IN ('Completed', 'Arrived') AND v.closed = 0
  AND v.encounter_type IS NOT NULL AND v.encounter_type <> 'Hospital Encounter'
GROUP BY ALL
