-- Pairs of providers who saw the same patient 1 to 30 days apart (DuckDB dialect).
WITH {current_lines},
done AS (
    SELECT patient_durable_key AS p, primary_visit_provider_durable_key AS d, date_value AS day
    FROM visit_fact v JOIN appointment_profile_dim USING (appointment_profile_key) JOIN dated ON appointment_date_key = date_key
    WHERE v.count = 1 AND appointment_status IN ('Completed', 'Arrived') AND patient_durable_key > 0 AND primary_visit_provider_durable_key > 0
)
SELECT a.d AS ProviderDurableKey, b.d AS NextProviderDurableKey, count(DISTINCT a.p) AS SharedPatients, count(*) AS VisitPairs,
       avg(b.day - a.day) AS AvgDaysBetween
FROM done a JOIN done b ON a.p = b.p AND a.d <> b.d AND b.day - a.day BETWEEN 1 AND 30
GROUP BY ALL
