-- Charge groups that net to zero with at least one non-zero line (DuckDB dialect).
WITH {current_lines}
SELECT encounter_key, billing_system_type, billing_account_key, billing_procedure_code, Lines, NonZeroLines, GrossAmount FROM (
    SELECT encounter_key, billing_system_type, billing_account_key, billing_procedure_code,
           sum(amount) AS net, count(*) AS Lines, count(*) FILTER (WHERE amount <> 0) AS NonZeroLines,
           CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(28, 2)) AS GrossAmount
    FROM cur_charges GROUP BY ALL)
WHERE net = 0 AND NonZeroLines > 0
