-- Reversals beside the lines that they take back (DuckDB dialect).
WITH {current_lines},
links AS (
    SELECT r.*, t.amount AS reversal, o.amount AS original, CAST(t.posted_at AS DATE) - CAST(o.posted_at AS DATE) AS days
    FROM billing_reversal_fact r
    LEFT JOIN cur_tx t ON t.billing_transaction_key = r.reversal_transaction_key
    LEFT JOIN cur_tx o ON o.billing_transaction_key = r.original_transaction_key
),
rest AS (
    SELECT *, original + coalesce(sum(reversal) OVER (PARTITION BY original_transaction_key), 0) AS remaining FROM links
)
SELECT reversal_transaction_key, original_transaction_key, reversal AS ReversalAmount, original AS OriginalAmount,
       remaining AS RemainingAmount, days AS DaysToReversal,
       CASE WHEN original IS NULL THEN 'no original' WHEN reversal IS NULL THEN 'no reversal' WHEN remaining = 0 THEN 'full'
            WHEN sign(remaining) = sign(original) THEN 'partial' ELSE 'over' END AS Outcome
FROM rest
