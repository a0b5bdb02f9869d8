-- What accounts owe on 2019-06-30 by age, with credits paying the oldest debits first, line by line (DuckDB dialect).
WITH {current_lines},
lines AS (
    SELECT billing_account_key, amount, DATE '2019-06-30' - CAST(posted_at AS DATE) AS days,
           sum(greatest(amount, 0)) OVER (PARTITION BY billing_account_key ORDER BY posted_at, billing_transaction_key) AS so_far,
           -sum(least(amount, 0)) OVER (PARTITION BY billing_account_key) AS credit
    FROM cur_tx WHERE CAST(posted_at AS DATE) <= DATE '2019-06-30'
),
unpaid AS (SELECT *, greatest(0, least(greatest(amount, 0), so_far - credit)) AS rest FROM lines),
owed AS (
    SELECT billing_account_key, sum(amount) AS balance,
           coalesce(sum(rest) FILTER (WHERE days <= 30), 0) AS a, coalesce(sum(rest) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS b,
           coalesce(sum(rest) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS c, coalesce(sum(rest) FILTER (WHERE days BETWEEN 91 AND 120), 0) AS d,
           coalesce(sum(rest) FILTER (WHERE days > 120), 0) AS e, greatest(0, max(credit) - sum(greatest(amount, 0))) AS excess
    FROM unpaid GROUP BY billing_account_key
)
SELECT o.billing_account_key, account_epic_id AS AccountEpicId, financial_class AS FinancialClass, balance AS Balance,
       a AS Days0To30, b AS Days31To60, c AS Days61To90, d AS Days91To120, e AS DaysOver120, excess AS UnappliedCredit
FROM owed o LEFT JOIN billing_account_fact USING (billing_account_key)
