"""Conformed dimensions: statuses, departments, places, providers, patients, window keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.labels import bracket_label
from carestar.params import (
    APP_PROVIDER_TYPES,
    BLANK_PROVIDER_IDS,
    DEPARTMENT_ID_TYPE,
    EXCLUDED_APPOINTMENT_STATUSES,
    FACILITY_ID_TYPE,
    PROVIDER_ID_TYPE,
)
from carestar.plans.scope import AREA_TAG



def appointment_statuses(profiles: DataFrame) -> DataFrame:
    """Usable appointment profiles with encounter count, status group and sortable status.

    Canceled, HH Incomplete and NULL statuses are dropped.  Comparisons are
    exact: case and trailing blanks make a status an ordinary other one.
    """
    status = F.col("appointment_status")
    taken_place = status.isin("Completed", "Arrived")
    return profiles.where(status.isNotNull() & ~status.isin(*EXCLUDED_APPOINTMENT_STATUSES)).select(
        F.col("appointment_profile_key").alias("AppointmentProfileKey"),
        status.alias("AppointmentStatus"),
        F.when(taken_place, F.lit(1)).cast("int").alias("WH_EncounterCount"),
        F.when(taken_place, F.lit(1))
        .when(status == "Left without seen", F.lit(2))
        .when(status == "No Show", F.lit(3))
        .when(status.isin("Scheduled", "Confirmed"), F.lit(4))
        .otherwise(F.lit(5))
        .cast("int")
        .alias("WH_StatusGroupingNumber"),
        F.when(status == "Completed", F.lit("1 - Completed"))
        .when(status == "Arrived", F.lit("2 - Arrived"))
        .when(status == "Scheduled", F.lit("3 - Scheduled"))
        .when(status == "No Show", F.lit("4 - No Show"))
        .when(status == "Left without seen", F.lit("5 - Left without Seen"))
        .otherwise(status)
        .alias("WH_AppointmentStatusWithSort"),
    )


def _department_columns(service_department: Column, location: Column) -> list[Column]:
    return [
        F.col("department_key").alias("ServiceDepartmentKey"),
        F.col("department_epic_id").alias("ServiceDepartmentId"),
        F.col("department_name").alias("ServiceDepartmentName"),
        service_department.alias("ServiceDepartment"),
        F.col("service_area_epic_id").alias("ServiceAreaEpicId"),
        F.col("location_epic_id").alias("LocationEpicId"),
        F.col("location_name").alias("LocationName"),
        location.alias("Location"),
    ]


def service_departments_by_area(departments: DataFrame, areas: Column) -> DataFrame:
    """Service departments for each area in ``areas`` (an array column), tagged ``_area``.

    An area's own departments (id type ``EpicDepartmentId``) get bracketed
    labels; every sentinel department (key < 1) is added to every area with
    bare labels.  A sentinel that is also an own department appears twice.
    """
    own = departments.where(
        (F.col("id_type") == DEPARTMENT_ID_TYPE) & F.array_contains(areas, F.col("service_area_epic_id"))
    ).select(
        *_department_columns(
            bracket_label(F.col("department_name"), F.col("department_epic_id")),
            bracket_label(F.col("location_name"), F.col("location_epic_id")),
        ),
        F.col("service_area_epic_id").alias(AREA_TAG),
    )
    sentinels = departments.where(F.col("department_key") < 1).select(
        *_department_columns(F.col("department_name"), F.col("location_name")),
        F.explode(areas).alias(AREA_TAG),
    )
    return own.unionByName(sentinels)


def service_departments(departments: DataFrame, area: str = "10") -> DataFrame:
    """Departments of one service area with bracketed labels, plus every sentinel department."""
    return service_departments_by_area(departments, F.array(F.lit(area))).drop(AREA_TAG)


def places_of_service(places: DataFrame) -> DataFrame:
    """Facility places of service and sentinels with a display label."""
    key = F.col("place_of_service_key")
    label = F.when(key > 0, bracket_label(F.col("name"), F.col("place_of_service_epic_id"))).otherwise(
        F.col("name")
    )
    return places.where((key < 1) | (F.col("id_type") == FACILITY_ID_TYPE)).select(
        key.alias("PlaceOfServiceKey"),
        F.col("place_of_service_epic_id").alias("PlaceOfServiceEpicId"),
        F.col("name").alias("PlaceOfServiceName"),
        label.alias("PlaceOfService"),
        F.col("type").alias("PlaceOfServiceType"),
    )


def current_providers(providers: DataFrame) -> DataFrame:
    """Current provider versions with a display label and the advanced-practice flag.

    A durable key with two current versions yields two rows; nothing is deduplicated.
    """
    key = F.col("provider_key")
    epic_id = F.col("provider_epic_id")
    bare = (key < 0) | epic_id.isin(*BLANK_PROVIDER_IDS)
    label = F.when(bare, F.col("name")).otherwise(
        F.concat(F.col("name"), F.lit(" ["), epic_id, F.lit("] - "), F.col("type"))
    )
    return providers.where(
        (F.col("is_current") == 1) & ((F.col("id_type") == PROVIDER_ID_TYPE) | (key < 0))
    ).select(
        key.alias("ProviderKey"),
        F.col("durable_key").alias("ProviderDurableKey"),
        label.alias("Provider"),
        F.col("type").alias("ProviderType"),
        epic_id.alias("ProviderEpicId"),
        F.col("npi").alias("Npi"),
        F.col("primary_specialty").alias("PrimarySpecialty"),
        F.when(F.col("type").isin(*APP_PROVIDER_TYPES), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("APPFlag"),
    )


def current_patients(patients: DataFrame) -> DataFrame:
    """Current patient versions (sentinel included, duplicates kept) with the MRN as stored."""
    return patients.where(F.col("is_current") == 1).select(
        F.col("patient_key").alias("PatientKey"),
        F.col("durable_key").alias("DurableKey"),
        F.col("primary_mrn").alias("PrimaryMrn"),
    )


def _date_of(text: str) -> Column:
    return F.to_date(F.lit(text), "yyyyMMdd")


def date_key_bounds(date_dim: DataFrame, start: str, end: str) -> DataFrame:
    """One row with the date keys of the window's start and end dates.

    Each key is a scalar subquery: a date with no row gives NULL, a date with
    several rows fails the query.
    """

    def key_of(text: str) -> Column:
        return date_dim.where(F.col("date_value") == _date_of(text)).select("date_key").scalar()

    return date_dim.sparkSession.range(1).select(
        key_of(start).cast("bigint").alias("StartDateKey"),
        key_of(end).cast("bigint").alias("EndDateKey"),
    )


class DuplicateDate(ValueError):
    """A window date matches more than one date_dim row."""


def resolve_window(date_dim: DataFrame, start: str, end: str) -> tuple[int | None, int | None]:
    """The window's date keys as Python values, so that fact filters are static literals.

    Reads at most two aggregated rows from the calendar dimension.  Static
    bounds let Parquet row-group statistics and partition pruning skip data.
    """
    wanted = date_dim.where(F.col("date_value").isin(_date_of(start), _date_of(end)))
    rows = (
        wanted.groupBy(F.date_format("date_value", "yyyyMMdd").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("date_key").alias("k"))
        .collect()
    )
    found = {}
    for r in rows:
        if r["n"] > 1:
            raise DuplicateDate(f"date {r['d']} matches {r['n']} date_dim rows")
        found[r["d"]] = r["k"]
    return found.get(start), found.get(end)
