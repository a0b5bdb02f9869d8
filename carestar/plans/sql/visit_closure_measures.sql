-- Closure flags and counts per eligible visit with a usable status (DuckDB dialect).
WITH {report_inputs}
SELECT v.encounter_key, a.WH_EncounterCount,
    CASE WHEN v.closed = 1 THEN 'Y' WHEN v.closed IS NULL THEN 'N/A' ELSE 'N' END AS EncounterClosedYN,
    CASE WHEN v.encounter_type = 'Hospital Encounter' THEN 0 ELSE a.WH_EncounterCount END AS WH_Closeable_Encounters,
    CASE WHEN v.encounter_type <> 'Hospital Encounter' AND v.closed = 0 THEN a.WH_EncounterCount ELSE 0 END AS WH_OpenEncounters
FROM eligible_visits v
JOIN appointment_statuses a ON a.AppointmentProfileKey = v.appointment_profile_key
