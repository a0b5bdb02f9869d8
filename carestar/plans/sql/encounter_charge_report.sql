-- The full report: bag union of the four branches (DuckDB dialect).
SELECT * FROM ({visit_appointments})
UNION ALL SELECT * FROM ({visit_charges})
UNION ALL SELECT * FROM ({non_visit_appointments})
UNION ALL SELECT * FROM ({non_visit_charges})
