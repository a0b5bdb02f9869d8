"""Declared schemas of the ten warehouse tables and of the report.

Timestamps are stored without a time zone, so they are declared as
``timestamp_ntz``: calendar dates taken from them do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_DDL: dict[str, str] = {
    "date_dim": (
        "date_key bigint, date_value date, day_of_week string, year_month string, is_weekend int"
    ),
    "appointment_profile_dim": (
        "appointment_profile_key bigint, appointment_status string, cancel_reason string"
    ),
    "department_dim": (
        "department_key bigint, department_epic_id string, department_name string, id_type string, "
        "service_area_epic_id string, location_epic_id string, location_name string, specialty string"
    ),
    "place_of_service_dim": (
        "place_of_service_key bigint, place_of_service_epic_id string, name string, type string, "
        "id_type string"
    ),
    "provider_dim": (
        "provider_key bigint, durable_key bigint, provider_epic_id string, name string, type string, "
        "npi string, primary_specialty string, id_type string, is_current int"
    ),
    "patient_dim": (
        "patient_key bigint, durable_key bigint, primary_mrn string, birth_date date, sex string, "
        "postal_code string, is_current int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "encounter_fact": (
        "encounter_key bigint, encounter_epic_csn bigint, id_type string, date_key bigint, "
        "patient_durable_key bigint, provider_durable_key bigint, department_key bigint, "
        "place_of_service_key bigint, patient_class string, type string, visit_type string, count int"
    ),
    "visit_fact": (
        "encounter_key bigint, encounter_epic_csn bigint, id_type string, appointment_date_key bigint, "
        "appointment_time_of_day_key bigint, appointment_profile_key bigint, patient_durable_key bigint, "
        "primary_visit_provider_durable_key bigint, department_key bigint, encounter_type string, "
        "visit_type string, financial_class string, hospital_account_epic_id string, "
        "primary_professional_account_epic_id string, complete int, closed int, closed_date_key bigint, "
        "count int"
    ),
    "billing_account_fact": (
        "billing_account_key bigint, account_epic_id string, billing_system_type string, "
        "patient_durable_key bigint, financial_class string, account_status string, "
        "created_at timestamp_ntz"
    ),
    "billing_transaction_fact": (
        "billing_transaction_key bigint, transaction_type string, encounter_key bigint, "
        "service_date_key bigint, post_date_key bigint, patient_durable_key bigint, "
        "service_provider_durable_key bigint, billing_provider_durable_key bigint, "
        "department_key bigint, service_department_key bigint, billing_system_type string, "
        "billing_account_key bigint, billing_procedure_code string, amount decimal(18,2), "
        "billing_procedure_quantity bigint, posted_at timestamp_ntz, extracted_at timestamp_ntz, "
        "line_comment string"
    ),
    "billing_reversal_fact": "reversal_transaction_key bigint, original_transaction_key bigint",
}

#: The tables of the report; links between transactions are read on their own.
TABLES: tuple[str, ...] = tuple(name for name in TABLE_DDL if name != "billing_reversal_fact")


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _type_of(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def schema_of(columns: str) -> T.StructType:
    """A StructType from ``"name type, name type"`` (the types listed above), built without a session."""
    fields = []
    for item in columns.split(", "):
        col, kind = item.strip().split(" ")
        fields.append(T.StructField(col, _type_of(kind), True))
    return T.StructType(fields)


def table_schema(name: str) -> T.StructType:
    """The declared schema of a warehouse table."""
    return schema_of(TABLE_DDL[name])


# The 51 report columns, in order, with their types.
REPORT_DDL = (
    "RecordType string, AppointmentType string, EncounterEpicCsn bigint, PatientClass string, "
    "AppointmentProvider string, ApptProviderType string, ApptProviderPrimarySpecialty string, "
    "ChargeServiceProvider string, ChargeServiceProviderType string, "
    "ChargeServiceProviderPrimarySpecialty string, ChargeBillingProvider string, "
    "ChargeBillingProviderType string, ChargeBillingProviderPrimarySpecialty string, "
    "ProvidersForOrSearch string, APPServiceYN string, ServiceDepartment string, "
    "ServiceDepartmentId string, Location string, LocationEpicId string, "
    "ChargeServiceDepartment string, ChargeServiceDepartmentId string, ChargeLocation string, "
    "ChargeLocationEpicId string, WH_AppointmentStatus string, EncounterType string, "
    "VisitType string, VisitFinancialClass string, EncounterOrServiceDateKey bigint, "
    "AppointmentTimeHMM bigint, PrimaryMrn string, HospitalAccountEpicId string, "
    "PrimaryProfessionalAccountEpicId string, CompleteFlag int, EncounterClosedYN string, "
    "ClosedDateKey bigint, AppointmentCount int, PBChargeAmount decimal(28,2), "
    "PBChargeCount bigint, PBProcedureQuantity bigint, PBBillingCodes string, "
    "HBChargeAmount decimal(28,2), HBChargeCount bigint, HBProcedureQuantity bigint, "
    "HBBillingCodes string, TotalChargeAmount decimal(29,2), "
    "EncounterCSNAssociatedChargesCategory string, WH_AppointmentStatusWithSort string, "
    "WH_StatusGroupingNumber int, WH_EncounterCount int, WH_Closeable_Encounters int, "
    "WH_OpenEncounters int"
)

REPORT_SCHEMA: T.StructType = schema_of(REPORT_DDL)
REPORT_COLUMNS: tuple[str, ...] = tuple(f.name for f in REPORT_SCHEMA.fields)
