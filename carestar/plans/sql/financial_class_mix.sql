-- Visits and completed visits per month and financial class (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL)
SELECT d.year_month AS YearMonth, v.financial_class AS FinancialClass, count(*) AS Visits,
       count(*) FILTER (WHERE p.appointment_status IN ('Completed', 'Arrived')) AS CompletedVisits
FROM visit_fact v JOIN dated d ON d.date_key = v.appointment_date_key
LEFT JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
WHERE v.count = 1 GROUP BY ALL
