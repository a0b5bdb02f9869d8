-- Encounters held and not held per month, type and patient class (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL)
SELECT d.year_month AS YearMonth, e.type AS EncounterType, e.patient_class AS PatientClass,
       count(*) FILTER (WHERE e.count = 1) AS Held,
       count(*) FILTER (WHERE e.count IS NULL OR e.count <> 1) AS NotHeld
FROM encounter_fact e LEFT JOIN dated d ON d.date_key = e.date_key
WHERE e.encounter_key > 0 GROUP BY ALL
