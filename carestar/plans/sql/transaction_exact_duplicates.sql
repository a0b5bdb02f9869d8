-- Transaction keys stored more than once (DuckDB dialect).
SELECT billing_transaction_key, count(*) AS Rows, count(DISTINCT extracted_at) AS Versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_transaction_fact t2
                                         WHERE t2.billing_transaction_key = t.billing_transaction_key)) AS ExactCopies,
       count(DISTINCT amount) > 1 AS AmountChanged
FROM billing_transaction_fact t GROUP BY billing_transaction_key HAVING count(*) > 1
