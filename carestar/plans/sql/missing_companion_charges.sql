-- Encounters that lack a code which accompanies one of theirs in at least 80% of 20 or more encounters (DuckDB dialect).
WITH {current_lines},
held AS (
    SELECT encounter_key AS e, billing_procedure_code AS code FROM cur_charges
    WHERE encounter_key > 0 AND billing_procedure_code IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
),
counts AS (SELECT code, count(*) AS n FROM held GROUP BY code),
companions AS (
    SELECT a.code AS a, b.code AS b, n, count(*) / n AS share
    FROM held a JOIN held b ON a.e = b.e AND a.code <> b.code JOIN counts c ON c.code = a.code
    GROUP BY a.code, b.code, n HAVING n >= 20 AND count(*) / n >= 0.8
)
SELECT e AS encounter_key, b AS MissingCode, a AS BecauseOfCode, n AS Encounters, share AS Share
FROM held JOIN companions ON code = a
WHERE (e, b) NOT IN (SELECT (e, code) FROM held)
QUALIFY row_number() OVER (PARTITION BY e, b ORDER BY share DESC, a) = 1
