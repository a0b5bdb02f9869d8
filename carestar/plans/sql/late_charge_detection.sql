-- Current charge lines posted more than 30 days after service (DuckDB dialect).
WITH {current_lines}
SELECT c.billing_transaction_key, c.encounter_key, c.service_date_key, c.post_date_key, c.billing_system_type, c.amount,
       CAST(date_diff('day', d.date_value, CAST(c.posted_at AS DATE)) AS INTEGER) AS LagDays
FROM cur_charges c JOIN dated d ON d.date_key = c.service_date_key
WHERE date_diff('day', d.date_value, CAST(c.posted_at AS DATE)) > 30
