-- Orphan counts per fact foreign key (DuckDB dialect).
WITH checks(TableName, ColumnName, value, found) AS (
    SELECT 'encounter_fact', 'date_key', date_key, date_key IN (SELECT date_key FROM date_dim) FROM encounter_fact
    UNION ALL SELECT 'encounter_fact', 'patient_durable_key', patient_durable_key, patient_durable_key IN (SELECT durable_key FROM patient_dim) FROM encounter_fact
    UNION ALL SELECT 'encounter_fact', 'provider_durable_key', provider_durable_key, provider_durable_key IN (SELECT durable_key FROM provider_dim) FROM encounter_fact
    UNION ALL SELECT 'encounter_fact', 'department_key', department_key, department_key IN (SELECT department_key FROM department_dim) FROM encounter_fact
    UNION ALL SELECT 'encounter_fact', 'place_of_service_key', place_of_service_key, place_of_service_key IN (SELECT place_of_service_key FROM place_of_service_dim) FROM encounter_fact
    UNION ALL SELECT 'visit_fact', 'encounter_key', encounter_key, encounter_key IN (SELECT encounter_key FROM encounter_fact) FROM visit_fact
    UNION ALL SELECT 'visit_fact', 'appointment_date_key', appointment_date_key, appointment_date_key IN (SELECT date_key FROM date_dim) FROM visit_fact
    UNION ALL SELECT 'visit_fact', 'closed_date_key', closed_date_key, closed_date_key IN (SELECT date_key FROM date_dim) FROM visit_fact
    UNION ALL SELECT 'visit_fact', 'appointment_profile_key', appointment_profile_key, appointment_profile_key IN (SELECT appointment_profile_key FROM appointment_profile_dim) FROM visit_fact
    UNION ALL SELECT 'visit_fact', 'patient_durable_key', patient_durable_key, patient_durable_key IN (SELECT durable_key FROM patient_dim) FROM visit_fact
    UNION ALL SELECT 'visit_fact', 'primary_visit_provider_durable_key', primary_visit_provider_durable_key, primary_visit_provider_durable_key IN (SELECT durable_key FROM provider_dim) FROM visit_fact
    UNION ALL SELECT 'visit_fact', 'department_key', department_key, department_key IN (SELECT department_key FROM department_dim) FROM visit_fact
    UNION ALL SELECT 'billing_account_fact', 'patient_durable_key', patient_durable_key, patient_durable_key IN (SELECT durable_key FROM patient_dim) FROM billing_account_fact
    UNION ALL SELECT 'billing_transaction_fact', 'encounter_key', encounter_key, encounter_key IN (SELECT encounter_key FROM encounter_fact) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'service_date_key', service_date_key, service_date_key IN (SELECT date_key FROM date_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'post_date_key', post_date_key, post_date_key IN (SELECT date_key FROM date_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'patient_durable_key', patient_durable_key, patient_durable_key IN (SELECT durable_key FROM patient_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'service_provider_durable_key', service_provider_durable_key, service_provider_durable_key IN (SELECT durable_key FROM provider_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'billing_provider_durable_key', billing_provider_durable_key, billing_provider_durable_key IN (SELECT durable_key FROM provider_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'department_key', department_key, department_key IN (SELECT department_key FROM department_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'service_department_key', service_department_key, service_department_key IN (SELECT department_key FROM department_dim) FROM billing_transaction_fact
    UNION ALL SELECT 'billing_transaction_fact', 'billing_account_key', billing_account_key, billing_account_key IN (SELECT billing_account_key FROM billing_account_fact) FROM billing_transaction_fact
)
SELECT TableName, ColumnName, count(value) AS RowsChecked,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT found) AS OrphanRows,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT found) AS OrphanKeys
FROM checks GROUP BY ALL
