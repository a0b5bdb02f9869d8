-- Encounters and patients per labelled place of service and month (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL)
SELECT p.PlaceOfServiceKey, d.year_month AS YearMonth, p.PlaceOfService, p.PlaceOfServiceType,
       count(*) AS Encounters, count(DISTINCT e.patient_durable_key) FILTER (WHERE e.patient_durable_key > 0) AS Patients
FROM encounter_fact e JOIN ({places_of_service}) p ON p.PlaceOfServiceKey = e.place_of_service_key
LEFT JOIN dated d ON d.date_key = e.date_key
WHERE e.encounter_key > 0 AND e.count = 1 GROUP BY ALL
