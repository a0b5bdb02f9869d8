-- Patient durable keys without exactly one current version (DuckDB dialect).
SELECT durable_key AS DurableKey, count(*) FILTER (WHERE is_current = 1) AS CurrentVersions, count(*) AS Versions,
       count(DISTINCT primary_mrn) FILTER (WHERE is_current = 1) AS CurrentMrns
FROM patient_dim GROUP BY durable_key HAVING count(*) FILTER (WHERE is_current = 1) <> 1
