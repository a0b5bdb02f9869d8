-- appointment_statuses from the shared report inputs (DuckDB dialect).
WITH {report_inputs}
SELECT * FROM appointment_statuses
