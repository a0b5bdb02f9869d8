-- Charge category per charged encounter (DuckDB dialect).
WITH {report_inputs}
SELECT EncounterKey,
    CASE
        WHEN coalesce(EncHBChargeCount, 0) > 0 AND coalesce(EncPBChargeCount, 0) > 0 THEN '2 - Both HB and PB'
        WHEN coalesce(EncHBChargeCount, 0) > 0 THEN '1 - HB Only'
        WHEN coalesce(EncPBChargeCount, 0) > 0 THEN '1 - PB Only'
        ELSE '0 - Neither HB nor PB' END AS EncounterCSNAssociatedChargesCategory
FROM encounter_charge_counts
