-- Patients with three or more no-show visits (DuckDB dialect).
SELECT v.patient_durable_key AS PatientDurableKey, count(*) AS NoShows, max(v.appointment_date_key) AS LastNoShowDateKey
FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
WHERE p.appointment_status = 'No Show' AND v.patient_durable_key > 0
GROUP BY ALL HAVING count(*) >= 3
