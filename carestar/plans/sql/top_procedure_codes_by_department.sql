-- Ten largest procedure codes by net charge per service department (DuckDB dialect).
WITH {current_lines}
SELECT ServiceDepartmentKey, Rank, BillingProcedureCode, NetAmount, Lines FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ServiceDepartmentKey ORDER BY NetAmount DESC, BillingProcedureCode) AS INTEGER) AS Rank
    FROM (SELECT service_department_key AS ServiceDepartmentKey, billing_procedure_code AS BillingProcedureCode,
                 CAST(sum(amount) AS DECIMAL(28, 2)) AS NetAmount, count(*) AS Lines
          FROM cur_charges WHERE billing_procedure_code IS NOT NULL GROUP BY ALL))
WHERE Rank <= 10
