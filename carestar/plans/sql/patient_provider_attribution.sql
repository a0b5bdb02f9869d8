-- Each patient's main provider over all completed visits (DuckDB dialect).
WITH pairs AS (
    SELECT patient_durable_key AS p, primary_visit_provider_durable_key AS d, count(*) AS n, max(appointment_date_key) AS last_key
    FROM visit_fact v JOIN appointment_profile_dim USING (appointment_profile_key)
    WHERE v.count = 1 AND appointment_status IN ('Completed', 'Arrived') AND patient_durable_key >= 1 AND primary_visit_provider_durable_key >= 1
    GROUP BY ALL
)
SELECT p AS PatientDurableKey, d AS ProviderDurableKey, n AS ProviderVisits, CAST(sum(n) OVER (PARTITION BY p) AS BIGINT) AS Visits, last_key AS LastDateKey
FROM pairs QUALIFY row_number() OVER (PARTITION BY p ORDER BY n DESC, last_key DESC, d) = 1
