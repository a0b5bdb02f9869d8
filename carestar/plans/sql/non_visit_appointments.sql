-- Report branch C: one appointment row per encounter without a visit row (DuckDB dialect).
WITH {report_inputs}
SELECT
    'Appointments' AS RecordType,
    replace(e.id_type, 'EpicEncounterCsnId:', '') AS AppointmentType,
    e.encounter_epic_csn AS EncounterEpicCsn,
    e.patient_class AS PatientClass,
    p.Provider AS AppointmentProvider, p.ProviderType AS ApptProviderType,
    p.PrimarySpecialty AS ApptProviderPrimarySpecialty,
    CAST(NULL AS VARCHAR) AS ChargeServiceProvider, CAST(NULL AS VARCHAR) AS ChargeServiceProviderType,
    CAST(NULL AS VARCHAR) AS ChargeServiceProviderPrimarySpecialty,
    CAST(NULL AS VARCHAR) AS ChargeBillingProvider, CAST(NULL AS VARCHAR) AS ChargeBillingProviderType,
    CAST(NULL AS VARCHAR) AS ChargeBillingProviderPrimarySpecialty,
    p.Provider AS ProvidersForOrSearch,
    CASE WHEN p.APPFlag > 0 THEN 'Y' ELSE 'N' END AS APPServiceYN,
    d.ServiceDepartment, d.ServiceDepartmentId, d.Location, d.LocationEpicId,
    CAST(NULL AS VARCHAR) AS ChargeServiceDepartment, CAST(NULL AS VARCHAR) AS ChargeServiceDepartmentId,
    CAST(NULL AS VARCHAR) AS ChargeLocation, CAST(NULL AS VARCHAR) AS ChargeLocationEpicId,
    CAST(NULL AS VARCHAR) AS WH_AppointmentStatus,
    e.type AS EncounterType, e.visit_type AS VisitType,
    CAST(NULL AS VARCHAR) AS VisitFinancialClass,
    e.date_key AS EncounterOrServiceDateKey,
    CAST(NULL AS BIGINT) AS AppointmentTimeHMM,
    pt.PrimaryMrn,
    CAST(NULL AS VARCHAR) AS HospitalAccountEpicId,
    CAST(NULL AS VARCHAR) AS PrimaryProfessionalAccountEpicId,
    CAST(NULL AS INTEGER) AS CompleteFlag,
    CAST(NULL AS VARCHAR) AS EncounterClosedYN,
    CAST(NULL AS BIGINT) AS ClosedDateKey,
    e.count AS AppointmentCount,
    CAST(NULL AS DECIMAL(28, 2)) AS PBChargeAmount, CAST(NULL AS BIGINT) AS PBChargeCount,
    CAST(NULL AS BIGINT) AS PBProcedureQuantity, CAST(NULL AS VARCHAR) AS PBBillingCodes,
    CAST(NULL AS DECIMAL(28, 2)) AS HBChargeAmount, CAST(NULL AS BIGINT) AS HBChargeCount,
    CAST(NULL AS BIGINT) AS HBProcedureQuantity, CAST(NULL AS VARCHAR) AS HBBillingCodes,
    CAST(NULL AS DECIMAL(29, 2)) AS TotalChargeAmount,
    CASE
        WHEN coalesce(k.EncHBChargeCount, 0) > 0 AND coalesce(k.EncPBChargeCount, 0) > 0 THEN '2 - Both HB and PB'
        WHEN coalesce(k.EncHBChargeCount, 0) > 0 THEN '1 - HB Only'
        WHEN coalesce(k.EncPBChargeCount, 0) > 0 THEN '1 - PB Only'
        ELSE '0 - Neither HB nor PB' END AS EncounterCSNAssociatedChargesCategory,
    CAST(NULL AS VARCHAR) AS WH_AppointmentStatusWithSort,
    CAST(NULL AS INTEGER) AS WH_StatusGroupingNumber,
    1 AS WH_EncounterCount, 0 AS WH_Closeable_Encounters, 0 AS WH_OpenEncounters
FROM non_visit_encounters e
JOIN current_providers p ON p.ProviderDurableKey = e.provider_durable_key
JOIN service_departments d ON d.ServiceDepartmentKey = e.department_key
JOIN current_patients pt ON pt.DurableKey = e.patient_durable_key
LEFT JOIN encounter_charge_counts k ON k.EncounterKey = e.encounter_key
