-- Share of visits seen by advanced-practice providers per department and month (DuckDB dialect).
WITH {report_inputs},
dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL),
app AS (SELECT DISTINCT ProviderDurableKey FROM current_providers WHERE APPFlag = 1)
SELECT v.department_key AS DepartmentKey, d.year_month AS YearMonth, count(*) AS Visits,
       count(app.ProviderDurableKey) AS AppVisits,
       CAST(count(app.ProviderDurableKey) AS DOUBLE) / count(*) AS AppShare
FROM visit_fact v JOIN dated d ON d.date_key = v.appointment_date_key
LEFT JOIN app ON app.ProviderDurableKey = v.primary_visit_provider_durable_key
WHERE v.count = 1 GROUP BY ALL
