-- Report branch A: one appointment row per eligible visit (DuckDB dialect).
WITH {report_inputs}
SELECT
    'Appointments' AS RecordType,
    replace(v.id_type, 'EpicEncounterCsnId:', '') AS AppointmentType,
    v.encounter_epic_csn AS EncounterEpicCsn,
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
    a.AppointmentStatus AS WH_AppointmentStatus,
    v.encounter_type AS EncounterType, v.visit_type AS VisitType,
    v.financial_class AS VisitFinancialClass,
    v.appointment_date_key AS EncounterOrServiceDateKey,
    v.appointment_time_of_day_key AS AppointmentTimeHMM,
    pt.PrimaryMrn,
    v.hospital_account_epic_id AS HospitalAccountEpicId,
    v.primary_professional_account_epic_id AS PrimaryProfessionalAccountEpicId,
    v.complete AS CompleteFlag,
    CASE WHEN v.closed = 1 THEN 'Y' WHEN v.closed IS NULL THEN 'N/A' ELSE 'N' END AS EncounterClosedYN,
    v.closed_date_key AS ClosedDateKey,
    v.count AS AppointmentCount,
    CAST(NULL AS DECIMAL(28, 2)) AS PBChargeAmount, CAST(NULL AS BIGINT) AS PBChargeCount,
    CAST(NULL AS BIGINT) AS PBProcedureQuantity, CAST(NULL AS VARCHAR) AS PBBillingCodes,
    CAST(NULL AS DECIMAL(28, 2)) AS HBChargeAmount, CAST(NULL AS BIGINT) AS HBChargeCount,
    CAST(NULL AS BIGINT) AS HBProcedureQuantity, CAST(NULL AS VARCHAR) AS HBBillingCodes,
    CAST(NULL AS DECIMAL(29, 2)) AS TotalChargeAmount,
    CASE
        WHEN a.WH_EncounterCount IS NULL THEN NULL
        WHEN coalesce(k.EncHBChargeCount, 0) > 0 AND coalesce(k.EncPBChargeCount, 0) > 0 THEN '2 - Both HB and PB'
        WHEN coalesce(k.EncHBChargeCount, 0) > 0 THEN '1 - HB Only'
        WHEN coalesce(k.EncPBChargeCount, 0) > 0 THEN '1 - PB Only'
        ELSE '0 - Neither HB nor PB' END AS EncounterCSNAssociatedChargesCategory,
    a.WH_AppointmentStatusWithSort, a.WH_StatusGroupingNumber, a.WH_EncounterCount,
    CASE WHEN v.encounter_type = 'Hospital Encounter' THEN 0 ELSE a.WH_EncounterCount END AS WH_Closeable_Encounters,
    CASE WHEN v.encounter_type <> 'Hospital Encounter' AND v.closed = 0 THEN a.WH_EncounterCount ELSE 0 END AS WH_OpenEncounters
FROM eligible_visits v
JOIN encounter_fact e ON e.encounter_key = v.encounter_key
JOIN current_providers p ON p.ProviderDurableKey = v.primary_visit_provider_durable_key
JOIN service_departments d ON d.ServiceDepartmentKey = v.department_key
JOIN appointment_statuses a ON a.AppointmentProfileKey = v.appointment_profile_key
JOIN current_patients pt ON pt.DurableKey = v.patient_durable_key
LEFT JOIN encounter_charge_counts k ON k.EncounterKey = v.encounter_key
