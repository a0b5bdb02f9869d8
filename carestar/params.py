"""Report parameters and the business constants the report is defined by."""

from __future__ import annotations

from dataclasses import dataclass

# Appointment statuses that never enter the report (dropped from the profile list).
EXCLUDED_APPOINTMENT_STATUSES = ("Canceled", "HH Incomplete")

# Statuses meaning the visit took place.
TAKEN_PLACE_STATUSES = ("Completed", "Arrived")

# Visit types that are not patient care (financial navigation).
NAVIGATOR_VISIT_TYPES = ("FINANCIAL NAVIGATOR", "FINANCIAL NAVIGATOR TRANSFER")

# Encounter types recorded in error.
ERRONEOUS_ENCOUNTER_TYPES = ("Erroneous Encounter", "Erroneous Telephone Encounter")

# Extra visit type left out of the encounters that have no visit row.
UNSPECIFIED_VISIT_TYPE = "*Unspecified"

# Provider types that count as advanced-practice providers (APP).
APP_PROVIDER_TYPES = (
    "Nurse Practitioner",
    "Physician Assistant",
    "BHS Nurse Practitioner",
    "BHS Physician Assistant",
    "Nurse Anesthetist",
    "Certified Nurse Midwife",
)

# The id types that mark the warehouse's own members.
DEPARTMENT_ID_TYPE = "EpicDepartmentId"
FACILITY_ID_TYPE = "EpicFacilityProfileId"
PROVIDER_ID_TYPE = "EpicProviderId"

# Prefix removed from the encounter id type to give the appointment type.
ENCOUNTER_ID_TYPE_TAG = "EpicEncounterCsnId:"

# Provider ids that mean "no usable id" in a label.
BLANK_PROVIDER_IDS = ("", "*Deleted")

PROFESSIONAL = "Professional"
HOSPITAL = "Hospital"
HOSPITAL_ENCOUNTER = "Hospital Encounter"
CHARGE = "Charge"

# Longest id kept in a label; longer ids are cut to this many characters.
LABEL_ID_LENGTH = 24


@dataclass(frozen=True)
class ReportParams:
    """Window (yyyyMMdd strings, both ends inclusive) and service area of a report run.

    ``row_cap`` is off by default: every qualifying row is reported.  When set,
    each report branch keeps its first ``row_cap`` rows in a total order.
    """

    start: str = "20190101"
    end: str = "20190201"
    service_area: str = "10"
    row_cap: int | None = None
