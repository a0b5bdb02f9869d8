-- Current transactions and current charge lines, plus dated calendar rows (DuckDB dialect).
cur_tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY billing_transaction_key ORDER BY extracted_at DESC) AS rn
        FROM billing_transaction_fact)
    WHERE rn = 1
),
cur_charges AS (SELECT * FROM cur_tx WHERE transaction_type = 'Charge'),
dated AS (SELECT date_key, date_value, year_month FROM date_dim WHERE date_value IS NOT NULL)
