-- Report branch D: one charge row per charge grain of an encounter without a visit row (DuckDB dialect).
WITH {report_inputs},
rows AS (
    SELECT c.*, e.*,
           sp.Provider AS sp_name, sp.ProviderType AS sp_type, sp.PrimarySpecialty AS sp_spec, sp.APPFlag AS sp_app,
           bp.Provider AS bp_name, bp.ProviderType AS bp_type, bp.PrimarySpecialty AS bp_spec, bp.APPFlag AS bp_app,
           ap.Provider AS ap_name, ap.ProviderType AS ap_type, ap.PrimarySpecialty AS ap_spec, ap.APPFlag AS ap_app,
           cd.ServiceDepartment AS cd_name, cd.ServiceDepartmentId AS cd_id, cd.Location AS cd_loc, cd.LocationEpicId AS cd_loc_id,
           ad.ServiceDepartment AS ad_name, ad.ServiceDepartmentId AS ad_id, ad.Location AS ad_loc, ad.LocationEpicId AS ad_loc_id,
           pt.PrimaryMrn
    FROM charge_summary c
    JOIN non_visit_encounters e ON e.encounter_key = c.EncounterKey
    JOIN current_providers sp ON sp.ProviderDurableKey = c.ServiceProviderDurableKey
    JOIN current_providers bp ON bp.ProviderDurableKey = c.BillingProviderDurableKey
    JOIN current_providers ap ON ap.ProviderDurableKey = e.provider_durable_key
    JOIN service_departments cd ON cd.ServiceDepartmentKey = c.ServiceDepartmentKey
    JOIN service_departments ad ON ad.ServiceDepartmentKey = e.department_key
    JOIN current_patients pt ON pt.DurableKey = c.PatientDurableKey
),
counted AS (
    SELECT *,
        sum(HBChargeCount) OVER (PARTITION BY EncounterKey) AS enc_hb,
        sum(PBChargeCount) OVER (PARTITION BY EncounterKey) AS enc_pb
    FROM rows
)
SELECT
    'Charges' AS RecordType,
    replace(r.id_type, 'EpicEncounterCsnId:', '') AS AppointmentType,
    r.encounter_epic_csn AS EncounterEpicCsn,
    r.patient_class AS PatientClass,
    r.ap_name AS AppointmentProvider, r.ap_type AS ApptProviderType, r.ap_spec AS ApptProviderPrimarySpecialty,
    r.sp_name AS ChargeServiceProvider, r.sp_type AS ChargeServiceProviderType, r.sp_spec AS ChargeServiceProviderPrimarySpecialty,
    r.bp_name AS ChargeBillingProvider, r.bp_type AS ChargeBillingProviderType, r.bp_spec AS ChargeBillingProviderPrimarySpecialty,
    r.ap_name || '; ' || r.sp_name || '; ' || r.bp_name AS ProvidersForOrSearch,
    CASE WHEN r.ap_app + r.sp_app + r.bp_app > 0 THEN 'Y' ELSE 'N' END AS APPServiceYN,
    r.ad_name AS ServiceDepartment, r.ad_id AS ServiceDepartmentId, r.ad_loc AS Location, r.ad_loc_id AS LocationEpicId,
    r.cd_name AS ChargeServiceDepartment, r.cd_id AS ChargeServiceDepartmentId, r.cd_loc AS ChargeLocation, r.cd_loc_id AS ChargeLocationEpicId,
    CAST(NULL AS VARCHAR) AS WH_AppointmentStatus,
    r.type AS EncounterType, r.visit_type AS VisitType, CAST(NULL AS VARCHAR) AS VisitFinancialClass,
    r.ServiceDateKey AS EncounterOrServiceDateKey,
    CAST(0 AS BIGINT) AS AppointmentTimeHMM,
    r.PrimaryMrn,
    hb.account_epic_id AS HospitalAccountEpicId,
    pb.account_epic_id AS PrimaryProfessionalAccountEpicId,
    CAST(NULL AS INTEGER) AS CompleteFlag,
    CAST(NULL AS VARCHAR) AS EncounterClosedYN,
    CAST(NULL AS BIGINT) AS ClosedDateKey,
    0 AS AppointmentCount,
    r.PBChargeAmount, r.PBChargeCount, r.PBProcedureQuantity, r.PBBillingCodes,
    r.HBChargeAmount, r.HBChargeCount, r.HBProcedureQuantity, r.HBBillingCodes,
    CAST(coalesce(r.PBChargeAmount, 0) + coalesce(r.HBChargeAmount, 0) AS DECIMAL(29, 2)) AS TotalChargeAmount,
    CASE
        WHEN coalesce(r.enc_hb, 0) > 0 AND coalesce(r.enc_pb, 0) > 0 THEN '2 - Both HB and PB'
        WHEN coalesce(r.enc_hb, 0) > 0 THEN '1 - HB Only'
        WHEN coalesce(r.enc_pb, 0) > 0 THEN '1 - PB Only'
        ELSE '0 - Neither HB nor PB' END AS EncounterCSNAssociatedChargesCategory,
    CAST(NULL AS VARCHAR) AS WH_AppointmentStatusWithSort,
    CAST(NULL AS INTEGER) AS WH_StatusGroupingNumber,
    0 AS WH_EncounterCount, 0 AS WH_Closeable_Encounters, 0 AS WH_OpenEncounters
FROM counted r
LEFT JOIN billing_account_fact hb ON hb.billing_account_key = r.HBBillingAccountKey AND r.HBBillingAccountKey > 0
LEFT JOIN billing_account_fact pb ON pb.billing_account_key = r.PBBillingAccountKey AND r.PBBillingAccountKey > 0
