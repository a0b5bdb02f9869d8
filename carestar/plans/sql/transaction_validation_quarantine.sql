-- Quarantined current transactions with the first rule each breaks (DuckDB dialect).
WITH {current_lines}
SELECT * FROM (
    SELECT t.billing_transaction_key,
           CASE WHEN d.date_key IS NULL THEN 'bad_service_date'
                WHEN t.transaction_type IS NULL OR t.transaction_type NOT IN ('Charge', 'Payment', 'Adjustment') THEN 'bad_type'
                WHEN t.billing_system_type IS NULL THEN 'no_system'
                WHEN t.transaction_type = 'Charge' AND t.billing_procedure_code IS NULL THEN 'no_code'
                WHEN t.billing_procedure_quantity IS NULL THEN 'no_quantity' END AS Reason,
           t.transaction_type, t.service_date_key, t.amount
    FROM cur_tx t LEFT JOIN dated d ON d.date_key = t.service_date_key)
WHERE Reason IS NOT NULL
