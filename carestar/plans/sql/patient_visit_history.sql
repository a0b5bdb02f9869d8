-- Per patient encounter history (DuckDB dialect).
SELECT patient_durable_key AS PatientDurableKey, count(*) AS Encounters, min(date_key) AS FirstDateKey,
       max(date_key) AS LastDateKey, count(DISTINCT department_key) AS Departments,
       count(DISTINCT provider_durable_key) AS Providers
FROM encounter_fact WHERE encounter_key > 0 AND count = 1 GROUP BY patient_durable_key
