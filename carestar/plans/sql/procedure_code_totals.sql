-- Volume and net value of every procedure code per billing system (DuckDB dialect).
WITH {current_lines}
SELECT billing_procedure_code AS BillingProcedureCode, billing_system_type AS BillingSystemType,
       count(*) AS Lines, count(*) FILTER (WHERE amount <> 0) AS NonZeroLines,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS NetAmount,
       CAST(sum(billing_procedure_quantity) AS BIGINT) AS NetQuantity,
       count(DISTINCT encounter_key) FILTER (WHERE encounter_key > 0) AS Encounters
FROM cur_charges GROUP BY ALL
