-- Patients whose versions spell the MRN in more than one way (DuckDB dialect).
SELECT durable_key AS DurableKey, count(DISTINCT primary_mrn) AS Spellings, count(DISTINCT nf) AS NormalForms,
       min(nf) AS NormalMrn
FROM (SELECT durable_key, primary_mrn, ltrim(trim(primary_mrn, ' '), '0') AS nf FROM patient_dim WHERE primary_mrn IS NOT NULL)
GROUP BY durable_key HAVING count(DISTINCT primary_mrn) > 1
