-- No-show rate per provider among outcome visits (DuckDB dialect).
SELECT v.primary_visit_provider_durable_key AS ProviderDurableKey, count(*) AS OutcomeVisits,
       count(*) FILTER (WHERE p.appointment_status = 'No Show') AS NoShows,
       CAST(count(*) FILTER (WHERE p.appointment_status = 'No Show') AS DOUBLE) / count(*) AS NoShowRate
FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
WHERE p.appointment_status IN ('Completed', 'Arrived', 'No Show', 'Left without seen')
GROUP BY ALL
