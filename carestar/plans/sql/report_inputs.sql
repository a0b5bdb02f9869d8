-- Shared inputs of the encounter charge report, written directly from its definition
-- (DuckDB dialect).  Window 2019-01-01 to 2019-02-01 inclusive, service area '10'.
bounds AS (
    SELECT
        (SELECT date_key FROM date_dim WHERE date_value = DATE '2019-01-01') AS lo,
        (SELECT date_key FROM date_dim WHERE date_value = DATE '2019-02-01') AS hi
),
cur_tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY billing_transaction_key ORDER BY extracted_at DESC) AS rn
        FROM billing_transaction_fact)
    WHERE rn = 1
),
charge_detail AS (
    SELECT
        t.service_date_key AS ServiceDateKey,
        t.patient_durable_key AS PatientDurableKey,
        t.service_provider_durable_key AS ServiceProviderDurableKey,
        t.billing_provider_durable_key AS BillingProviderDurableKey,
        t.encounter_key AS EncounterKey,
        t.service_department_key AS ServiceDepartmentKey,
        t.billing_system_type AS BillingSystemType,
        t.billing_account_key AS BillingAccountKey,
        t.billing_procedure_code AS BillingProcedureCode,
        CAST(sum(t.amount) AS DECIMAL(28, 2)) AS ChargeAmount,
        CAST(sum(t.billing_procedure_quantity) AS BIGINT) AS BillingProcedureQuantity,
        CAST(count(*) FILTER (WHERE t.amount <> 0) AS BIGINT) AS ChargeCount
    FROM cur_tx t, bounds b
    WHERE t.transaction_type = 'Charge'
      AND t.service_date_key BETWEEN b.lo AND b.hi
      AND t.encounter_key > 0
      AND EXISTS (SELECT 1 FROM encounter_fact e WHERE e.encounter_key = t.encounter_key)
      AND EXISTS (SELECT 1 FROM department_dim d
                  WHERE d.department_key = t.department_key AND d.service_area_epic_id = '10')
    GROUP BY ALL
),
ranked_accounts AS (
    SELECT
        BillingAccountKey, BillingSystemType, EncounterKey, ServiceProviderDurableKey,
        BillingProviderDurableKey, ServiceDateKey, PatientDurableKey, ServiceDepartmentKey,
        CAST(row_number() OVER (
            PARTITION BY ServiceDateKey, PatientDurableKey, ServiceProviderDurableKey,
                         BillingProviderDurableKey, EncounterKey, ServiceDepartmentKey,
                         BillingSystemType
            ORDER BY total DESC, BillingAccountKey ASC NULLS LAST) AS INTEGER) AS Line
    FROM (
        SELECT ServiceDateKey, PatientDurableKey, ServiceProviderDurableKey,
               BillingProviderDurableKey, EncounterKey, ServiceDepartmentKey,
               BillingSystemType, BillingAccountKey, sum(ChargeAmount) AS total
        FROM charge_detail GROUP BY ALL)
),
grain_sums AS (
    SELECT
        ServiceDateKey, PatientDurableKey, ServiceProviderDurableKey,
        BillingProviderDurableKey, EncounterKey, ServiceDepartmentKey,
        CAST(sum(ChargeAmount) FILTER (WHERE BillingSystemType = 'Professional') AS DECIMAL(28, 2)) AS PBChargeAmount,
        CAST(sum(BillingProcedureQuantity) FILTER (WHERE BillingSystemType = 'Professional') AS BIGINT) AS PBProcedureQuantity,
        CAST(sum(ChargeCount) FILTER (WHERE BillingSystemType = 'Professional') AS BIGINT) AS PBChargeCount,
        string_agg(BillingProcedureCode, ', ' ORDER BY ChargeAmount DESC, BillingProcedureCode)
            FILTER (WHERE BillingSystemType = 'Professional' AND BillingProcedureQuantity <> 0) AS pb_codes,
        CAST(sum(ChargeAmount) FILTER (WHERE BillingSystemType = 'Hospital') AS DECIMAL(28, 2)) AS HBChargeAmount,
        CAST(sum(BillingProcedureQuantity) FILTER (WHERE BillingSystemType = 'Hospital') AS BIGINT) AS HBProcedureQuantity,
        CAST(sum(ChargeCount) FILTER (WHERE BillingSystemType = 'Hospital') AS BIGINT) AS HBChargeCount,
        string_agg(BillingProcedureCode, ', ' ORDER BY ChargeAmount DESC, BillingProcedureCode)
            FILTER (WHERE BillingSystemType = 'Hospital' AND BillingProcedureQuantity <> 0) AS hb_codes
    FROM charge_detail GROUP BY ALL
),
charge_summary AS (
    SELECT
        g.ServiceDateKey, g.PatientDurableKey, g.ServiceProviderDurableKey,
        g.BillingProviderDurableKey, g.EncounterKey, g.ServiceDepartmentKey,
        pb.BillingAccountKey AS PBBillingAccountKey,
        g.PBChargeAmount, g.PBProcedureQuantity, g.PBChargeCount,
        CASE WHEN grain_has_null THEN NULL ELSE g.pb_codes END AS PBBillingCodes,
        hb.BillingAccountKey AS HBBillingAccountKey,
        g.HBChargeAmount, g.HBProcedureQuantity, g.HBChargeCount,
        CASE WHEN grain_has_null THEN NULL ELSE g.hb_codes END AS HBBillingCodes
    FROM (SELECT *, (ServiceDateKey IS NULL OR PatientDurableKey IS NULL
                     OR ServiceProviderDurableKey IS NULL OR BillingProviderDurableKey IS NULL
                     OR EncounterKey IS NULL OR ServiceDepartmentKey IS NULL) AS grain_has_null
          FROM grain_sums) g
    LEFT JOIN ranked_accounts pb
        ON pb.Line = 1 AND pb.BillingSystemType = 'Professional'
       AND pb.ServiceDateKey = g.ServiceDateKey AND pb.PatientDurableKey = g.PatientDurableKey
       AND pb.ServiceProviderDurableKey = g.ServiceProviderDurableKey
       AND pb.BillingProviderDurableKey = g.BillingProviderDurableKey
       AND pb.EncounterKey = g.EncounterKey AND pb.ServiceDepartmentKey = g.ServiceDepartmentKey
    LEFT JOIN ranked_accounts hb
        ON hb.Line = 1 AND hb.BillingSystemType = 'Hospital'
       AND hb.ServiceDateKey = g.ServiceDateKey AND hb.PatientDurableKey = g.PatientDurableKey
       AND hb.ServiceProviderDurableKey = g.ServiceProviderDurableKey
       AND hb.BillingProviderDurableKey = g.BillingProviderDurableKey
       AND hb.EncounterKey = g.EncounterKey AND hb.ServiceDepartmentKey = g.ServiceDepartmentKey
),
encounter_charge_counts AS (
    SELECT EncounterKey,
           CAST(sum(PBChargeCount) AS BIGINT) AS EncPBChargeCount,
           CAST(sum(HBChargeCount) AS BIGINT) AS EncHBChargeCount
    FROM charge_summary GROUP BY EncounterKey
),
eligible_visits AS (
    SELECT v.* FROM visit_fact v, bounds b
    WHERE v.appointment_date_key BETWEEN b.lo AND b.hi
      AND v.count = 1
      AND v.visit_type NOT IN ('FINANCIAL NAVIGATOR', 'FINANCIAL NAVIGATOR TRANSFER')
      AND v.encounter_type NOT IN ('Erroneous Encounter', 'Erroneous Telephone Encounter')
),
non_visit_encounters AS (
    SELECT e.* FROM encounter_fact e, bounds b
    WHERE e.encounter_key > 0
      AND e.date_key BETWEEN b.lo AND b.hi
      AND e.count = 1
      AND NOT EXISTS (SELECT 1 FROM visit_fact v WHERE v.encounter_key = e.encounter_key)
      AND e.visit_type NOT IN ('FINANCIAL NAVIGATOR', 'FINANCIAL NAVIGATOR TRANSFER', '*Unspecified')
      AND e.type NOT IN ('Erroneous Encounter', 'Erroneous Telephone Encounter')
),
appointment_statuses AS (
    SELECT
        appointment_profile_key AS AppointmentProfileKey,
        appointment_status AS AppointmentStatus,
        CAST(CASE WHEN appointment_status IN ('Completed', 'Arrived') THEN 1 END AS INTEGER) AS WH_EncounterCount,
        CAST(CASE
            WHEN appointment_status IN ('Completed', 'Arrived') THEN 1
            WHEN appointment_status = 'Left without seen' THEN 2
            WHEN appointment_status = 'No Show' THEN 3
            WHEN appointment_status IN ('Scheduled', 'Confirmed') THEN 4
            ELSE 5 END AS INTEGER) AS WH_StatusGroupingNumber,
        CASE appointment_status
            WHEN 'Completed' THEN '1 - Completed'
            WHEN 'Arrived' THEN '2 - Arrived'
            WHEN 'Scheduled' THEN '3 - Scheduled'
            WHEN 'No Show' THEN '4 - No Show'
            WHEN 'Left without seen' THEN '5 - Left without Seen'
            ELSE appointment_status END AS WH_AppointmentStatusWithSort
    FROM appointment_profile_dim
    WHERE appointment_status NOT IN ('Canceled', 'HH Incomplete')
),
service_departments AS (
    SELECT department_key AS ServiceDepartmentKey, department_epic_id AS ServiceDepartmentId,
           department_name AS ServiceDepartmentName,
           department_name || ' [' || substr(department_epic_id, 1, 24) || ']' AS ServiceDepartment,
           service_area_epic_id AS ServiceAreaEpicId, location_epic_id AS LocationEpicId,
           location_name AS LocationName,
           location_name || ' [' || substr(location_epic_id, 1, 24) || ']' AS Location
    FROM department_dim
    WHERE id_type = 'EpicDepartmentId' AND service_area_epic_id = '10'
    UNION ALL
    SELECT department_key, department_epic_id, department_name, department_name,
           service_area_epic_id, location_epic_id, location_name, location_name
    FROM department_dim
    WHERE department_key < 1
),
current_providers AS (
    SELECT
        provider_key AS ProviderKey, durable_key AS ProviderDurableKey,
        CASE WHEN provider_key < 0 OR provider_epic_id IN ('', '*Deleted') THEN name
             ELSE name || ' [' || provider_epic_id || '] - ' || type END AS Provider,
        type AS ProviderType, provider_epic_id AS ProviderEpicId, npi AS Npi,
        primary_specialty AS PrimarySpecialty,
        CAST(CASE WHEN type IN ('Nurse Practitioner', 'Physician Assistant', 'BHS Nurse Practitioner',
                                'BHS Physician Assistant', 'Nurse Anesthetist',
                                'Certified Nurse Midwife') THEN 1 ELSE 0 END AS INTEGER) AS APPFlag
    FROM provider_dim
    WHERE is_current = 1 AND (id_type = 'EpicProviderId' OR provider_key < 0)
),
current_patients AS (
    SELECT patient_key AS PatientKey, durable_key AS DurableKey, primary_mrn AS PrimaryMrn
    FROM patient_dim WHERE is_current = 1
)
