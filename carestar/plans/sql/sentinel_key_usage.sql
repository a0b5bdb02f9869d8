-- Rows per fact key column and stored value below 1 (DuckDB dialect).
SELECT TableName, ColumnName, KeyValue, count(*) AS Rows FROM (
    SELECT 'encounter_fact' AS TableName, ColumnName, KeyValue FROM (
        UNPIVOT (SELECT encounter_key, encounter_epic_csn, date_key, patient_durable_key, provider_durable_key, department_key, place_of_service_key FROM encounter_fact)
        ON encounter_key, date_key, patient_durable_key, provider_durable_key, department_key, place_of_service_key
        INTO NAME ColumnName VALUE KeyValue)
    UNION ALL
    SELECT 'visit_fact', ColumnName, KeyValue FROM (
        UNPIVOT (SELECT encounter_key, appointment_date_key, appointment_profile_key, patient_durable_key, primary_visit_provider_durable_key, department_key, closed_date_key FROM visit_fact)
        ON encounter_key, appointment_date_key, appointment_profile_key, patient_durable_key, primary_visit_provider_durable_key, department_key, closed_date_key
        INTO NAME ColumnName VALUE KeyValue)
    UNION ALL
    SELECT 'billing_account_fact', ColumnName, KeyValue FROM (
        UNPIVOT (SELECT billing_account_key, patient_durable_key FROM billing_account_fact)
        ON billing_account_key, patient_durable_key INTO NAME ColumnName VALUE KeyValue)
    UNION ALL
    SELECT 'billing_transaction_fact', ColumnName, KeyValue FROM (
        UNPIVOT (SELECT billing_transaction_key, encounter_key, service_date_key, post_date_key, patient_durable_key, service_provider_durable_key, billing_provider_durable_key, department_key, service_department_key, billing_account_key FROM billing_transaction_fact)
        ON billing_transaction_key, encounter_key, service_date_key, post_date_key, patient_durable_key, service_provider_durable_key, billing_provider_durable_key, department_key, service_department_key, billing_account_key
        INTO NAME ColumnName VALUE KeyValue)
) WHERE KeyValue < 1 GROUP BY ALL
