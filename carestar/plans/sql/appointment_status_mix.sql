-- Visit counts by stored appointment status per department and month (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL)
SELECT v.department_key AS DepartmentKey, d.year_month AS YearMonth, p.appointment_status AS AppointmentStatus,
       p.appointment_profile_key IS NOT NULL AS HasProfile, count(*) AS Visits
FROM visit_fact v JOIN dated d ON d.date_key = v.appointment_date_key
LEFT JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
GROUP BY ALL
