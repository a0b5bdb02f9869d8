"""Encounter populations of the report: eligible visits and encounters without a visit row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.labels import closed_yn
from carestar.params import (
    ERRONEOUS_ENCOUNTER_TYPES,
    HOSPITAL_ENCOUNTER,
    NAVIGATOR_VISIT_TYPES,
    UNSPECIFIED_VISIT_TYPE,
)
from carestar.plans.scope import Scope


def _kept(col: str, excluded: tuple[str, ...]):
    """Non-NULL and not in the exclusion list (exact comparison)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*excluded)


def scoped_eligible_visits(visits: DataFrame, scope: Scope) -> DataFrame:
    """Visits in a window that took place (count = 1), not navigator and not erroneous.

    A visit without an encounter row still qualifies here.  All visit columns are kept.
    """
    taken = visits.where(
        (F.col("count") == 1)
        & _kept("visit_type", NAVIGATOR_VISIT_TYPES)
        & _kept("encounter_type", ERRONEOUS_ENCOUNTER_TYPES)
    )
    return scope.restrict(taken, "appointment_date_key")


def scoped_non_visit_encounters(encounters: DataFrame, visits: DataFrame, scope: Scope) -> DataFrame:
    """Encounters in a window with no visit row at all (any date or status).

    Positive key, count = 1, visit type not navigator or unspecified, type not
    erroneous.  The anti join reads every visit row, so an encounter whose
    visit is filtered out elsewhere is in neither population.
    """
    taken = encounters.where(
        (F.col("encounter_key") > 0)
        & (F.col("count") == 1)
        & _kept("visit_type", NAVIGATOR_VISIT_TYPES + (UNSPECIFIED_VISIT_TYPE,))
        & _kept("type", ERRONEOUS_ENCOUNTER_TYPES)
    )
    taken = scope.restrict(taken, "date_key")
    return taken.join(visits.select("encounter_key"), "encounter_key", "left_anti")


def closure_columns(wh_encounter_count: F.Column) -> dict[str, F.Column]:
    """Closure flag and the closeable and open encounter counts of a visit row."""
    not_hospital = F.col("encounter_type") != HOSPITAL_ENCOUNTER
    return {
        "EncounterClosedYN": closed_yn(F.col("closed")),
        "WH_Closeable_Encounters": F.when(F.col("encounter_type") == HOSPITAL_ENCOUNTER, F.lit(0))
        .otherwise(wh_encounter_count)
        .cast("int"),
        "WH_OpenEncounters": F.when(not_hospital & (F.col("closed") == 0), wh_encounter_count)
        .otherwise(F.lit(0))
        .cast("int"),
    }


def visit_closure_measures(eligible: DataFrame, statuses: DataFrame) -> DataFrame:
    """Closure flags and counts for each eligible visit with a usable appointment status."""
    joined = eligible.join(
        statuses.select("AppointmentProfileKey", "WH_EncounterCount"),
        F.col("appointment_profile_key") == F.col("AppointmentProfileKey"),
    )
    cols = closure_columns(F.col("WH_EncounterCount"))
    return joined.select(
        "encounter_key",
        "WH_EncounterCount",
        cols["EncounterClosedYN"].alias("EncounterClosedYN"),
        cols["WH_Closeable_Encounters"].alias("WH_Closeable_Encounters"),
        cols["WH_OpenEncounters"].alias("WH_OpenEncounters"),
    )
