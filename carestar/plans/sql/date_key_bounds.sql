-- Date keys of the report window (DuckDB dialect).
WITH {report_inputs}
SELECT lo AS StartDateKey, hi AS EndDateKey FROM bounds
