-- Completed visits whose next completed visit of the patient is within 7 days (DuckDB dialect).
WITH dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL),
done AS (
    SELECT v.encounter_key, v.patient_durable_key, v.appointment_date_key, v.appointment_time_of_day_key, d.date_value
    FROM visit_fact v JOIN appointment_profile_dim p ON p.appointment_profile_key = v.appointment_profile_key
    JOIN dated d ON d.date_key = v.appointment_date_key
    WHERE v.count = 1 AND p.appointment_status IN ('Completed', 'Arrived') AND v.patient_durable_key > 0
),
nexts AS (
    SELECT *, lead(encounter_key) OVER w AS nk, lead(appointment_date_key) OVER w AS nd, lead(date_value) OVER w AS nv
    FROM done
    WINDOW w AS (PARTITION BY patient_durable_key ORDER BY date_value, appointment_time_of_day_key NULLS FIRST, encounter_key)
)
SELECT encounter_key, patient_durable_key AS PatientDurableKey, appointment_date_key AS AppointmentDateKey,
       nk AS NextEncounterKey, nd AS NextAppointmentDateKey, CAST(date_diff('day', date_value, nv) AS INTEGER) AS DaysBetween
FROM nexts WHERE nk IS NOT NULL AND date_diff('day', date_value, nv) <= 7
