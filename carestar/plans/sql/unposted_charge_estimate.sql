-- Charges yet to post at the end of 2019-06, from how earlier months filled up (DuckDB dialect).
WITH {current_lines},
months AS (SELECT i, DATE '2018-07-01' + to_months(CAST(i AS INTEGER)) AS m FROM range(12) t(i)),
lines AS (
    SELECT i, amount, date_diff('month', m, date_trunc('month', posted_at)) AS age
    FROM cur_charges JOIN dated ON date_key = service_date_key JOIN months ON m = date_trunc('month', date_value)
),
cells AS (
    SELECT months.i, k, coalesce(sum(amount) FILTER (WHERE age <= k), 0) AS c
    FROM months CROSS JOIN range(12) t(k) LEFT JOIN lines ON lines.i = months.i GROUP BY months.i, k
),
factors AS (
    SELECT a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
    FROM cells a JOIN cells b ON b.i = a.i AND b.k = a.k + 1 WHERE a.i + b.k <= 11 GROUP BY a.k
),
grown AS (
    SELECT i, c, CAST(c AS DOUBLE) * coalesce((SELECT product(f) FROM factors WHERE factors.k >= cells.k), 1) AS expected
    FROM cells WHERE i + k = 11
)
SELECT strftime(m, '%Y-%m') AS ServiceMonth, c AS PostedAmount, expected AS ExpectedAmount, expected - CAST(c AS DOUBLE) AS UnpostedAmount,
       coalesce((SELECT sum(amount) FROM lines WHERE lines.i = grown.i), 0) AS FinalAmount
FROM grown JOIN months USING (i)
