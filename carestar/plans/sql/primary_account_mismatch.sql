-- Visits whose hospital account is not among their hospital charges' accounts (DuckDB dialect).
WITH {current_lines},
per_enc AS (
    SELECT c.encounter_key, list_sort(list(DISTINCT a.account_epic_id) FILTER (WHERE a.account_epic_id IS NOT NULL)) AS ids
    FROM cur_charges c LEFT JOIN billing_account_fact a ON a.billing_account_key = c.billing_account_key AND a.billing_account_key > 0
    WHERE c.billing_system_type = 'Hospital' GROUP BY c.encounter_key
)
SELECT v.encounter_key, v.hospital_account_epic_id AS VisitHospitalAccountEpicId,
       CASE WHEN len(p.ids) > 0 THEN array_to_string(p.ids, ', ') END AS ChargeAccountIds,
       coalesce(list_contains(p.ids, v.hospital_account_epic_id), false) AS Matches
FROM visit_fact v JOIN per_enc p ON p.encounter_key = v.encounter_key
