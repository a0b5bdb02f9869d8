-- Closed visits per department with mean and largest days to close (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL)
SELECT v.department_key AS DepartmentKey, count(*) AS ClosedVisits,
       CAST(avg(date_diff('day', a.date_value, c.date_value)) AS DOUBLE) AS AvgDaysToClose,
       CAST(max(date_diff('day', a.date_value, c.date_value)) AS INTEGER) AS MaxDaysToClose
FROM visit_fact v JOIN dated a ON a.date_key = v.appointment_date_key JOIN dated c ON c.date_key = v.closed_date_key
WHERE v.closed = 1 AND v.closed_date_key IS NOT NULL GROUP BY v.department_key
