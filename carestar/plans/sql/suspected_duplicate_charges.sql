-- Equal charge lines under different transaction keys that no reversal names (DuckDB dialect).
WITH {current_lines}
SELECT min(billing_transaction_key) AS FirstTransactionKey, patient_durable_key, service_date_key, service_provider_durable_key,
       billing_system_type, billing_procedure_code, amount, billing_procedure_quantity, count(*) AS Lines, amount * (count(*) - 1) AS ExcessAmount
FROM cur_charges c
WHERE amount > 0 AND billing_procedure_code IS NOT NULL AND patient_durable_key > 0 AND service_date_key > 0
  AND NOT EXISTS (SELECT 1 FROM billing_reversal_fact r
                  WHERE c.billing_transaction_key IN (r.reversal_transaction_key, r.original_transaction_key))
GROUP BY patient_durable_key, service_date_key, service_provider_durable_key, billing_system_type, billing_procedure_code, amount,
         billing_procedure_quantity
HAVING count(*) > 1
