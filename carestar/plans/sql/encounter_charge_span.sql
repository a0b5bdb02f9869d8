-- Per charged encounter: service date spread, lines and longest posting lag (DuckDB dialect).
WITH {current_lines}
SELECT c.encounter_key, min(c.service_date_key) AS FirstServiceDateKey, max(c.service_date_key) AS LastServiceDateKey,
       count(*) AS Lines, CAST(max(date_diff('day', d.date_value, CAST(c.posted_at AS DATE))) AS INTEGER) AS MaxLagDays
FROM cur_charges c JOIN dated d ON d.date_key = c.service_date_key
WHERE c.encounter_key > 0 GROUP BY c.encounter_key
