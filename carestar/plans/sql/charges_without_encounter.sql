-- Current charge lines that cannot reach an encounter (DuckDB dialect).
WITH {current_lines}
SELECT billing_transaction_key, encounter_key, service_date_key, patient_durable_key, billing_system_type, amount,
       CASE WHEN encounter_key < 1 THEN 'unlinked' ELSE 'missing' END AS Reason
FROM cur_charges c
WHERE c.encounter_key < 1 OR NOT EXISTS (SELECT 1 FROM encounter_fact e WHERE e.encounter_key = c.encounter_key)
