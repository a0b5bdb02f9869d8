-- Daily completed visits per area with a trailing seven-day average (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL),
daily AS (
    SELECT dep.service_area_epic_id AS ServiceAreaEpicId, d.date_value AS AppointmentDate, count(*) AS Visits
    FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
    JOIN dated d ON d.date_key = v.appointment_date_key
    LEFT JOIN department_dim dep ON dep.department_key = v.department_key
    WHERE v.count = 1 AND p.appointment_status IN ('Completed', 'Arrived')
    GROUP BY ALL
)
SELECT a.ServiceAreaEpicId, a.AppointmentDate, a.Visits,
       CAST((SELECT sum(b.Visits) FROM daily b
             WHERE b.ServiceAreaEpicId IS NOT DISTINCT FROM a.ServiceAreaEpicId
               AND b.AppointmentDate BETWEEN a.AppointmentDate - INTERVAL 6 DAY AND a.AppointmentDate) AS DOUBLE) / 7 AS Avg7
FROM daily a
