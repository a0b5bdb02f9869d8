-- Per service provider and month: encounters, non-zero lines, net amount, days worked (DuckDB dialect).
WITH {current_lines}
SELECT c.service_provider_durable_key AS ServiceProviderDurableKey, d.year_month AS YearMonth,
       count(DISTINCT c.encounter_key) FILTER (WHERE c.encounter_key > 0) AS Encounters,
       count(*) FILTER (WHERE c.amount <> 0) AS NonZeroLines,
       CAST(sum(c.amount) AS DECIMAL(28, 2)) AS NetAmount,
       count(DISTINCT c.service_date_key) AS WorkedDays
FROM cur_charges c JOIN dated d ON d.date_key = c.service_date_key
GROUP BY ALL
