"""Visit and encounter analytics: volumes, statuses, no-shows, closure and repeat visits."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.dates import with_calendar
from carestar.operators.relational import bounded_broadcast
from carestar.params import HOSPITAL_ENCOUNTER, TAKEN_PLACE_STATUSES
from carestar.plans.dimensions import current_providers, places_of_service
from carestar.plans.transactions import current_charges
from carestar.sources.sinks import written_once

OUTCOME_STATUSES = ("Completed", "Arrived", "No Show", "Left without seen")
NO_SHOW = "No Show"


def with_status(visits: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    """Attach the stored appointment status (``_status``) and whether a profile row matched."""
    prof = profiles.select(
        F.col("appointment_profile_key").alias("_profile"), F.col("appointment_status").alias("_status")
    )
    return visits.join(bounded_broadcast(prof), F.col("appointment_profile_key") == F.col("_profile"), how)


def completed_visits(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visits that took place: count = 1 and a status exactly 'Completed' or 'Arrived'."""
    return with_status(visits.where(F.col("count") == 1), profiles, "inner").where(
        F.col("_status").isin(*TAKEN_PLACE_STATUSES)
    )


def encounter_closure_lag(visits: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per department: closed visits and the mean and largest days from appointment to closing."""
    closed = visits.where((F.col("closed") == 1) & F.col("closed_date_key").isNotNull())
    closed = with_calendar(closed, date_dim, "appointment_date_key", "Appt")
    closed = with_calendar(closed, date_dim, "closed_date_key", "Closed")
    days = F.datediff(F.col("ClosedDate"), F.col("ApptDate"))
    return closed.groupBy(F.col("department_key").alias("DepartmentKey")).agg(
        F.count(F.lit(1)).alias("ClosedVisits"),
        F.avg(days).cast("double").alias("AvgDaysToClose"),
        F.max(days).cast("int").alias("MaxDaysToClose"),
    )


def place_of_service_encounters(encounters: DataFrame, places: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Encounters and distinct patients per labelled place of service and month."""
    held = encounters.where((F.col("encounter_key") > 0) & (F.col("count") == 1))
    labelled = held.join(
        bounded_broadcast(places_of_service(places)),
        F.col("place_of_service_key") == F.col("PlaceOfServiceKey"),
    )
    labelled = with_calendar(labelled, date_dim, "date_key", "Encounter", how="left")
    return labelled.groupBy(
        "PlaceOfServiceKey",
        F.col("EncounterYearMonth").alias("YearMonth"),
        "PlaceOfService",
        "PlaceOfServiceType",
    ).agg(
        F.count(F.lit(1)).alias("Encounters"),
        F.count_distinct(F.when(F.col("patient_durable_key") > 0, F.col("patient_durable_key"))).alias("Patients"),
    )


def financial_class_mix(visits: DataFrame, profiles: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Visits and completed visits per month and stored financial class."""
    held = with_calendar(visits.where(F.col("count") == 1), date_dim, "appointment_date_key", "Appt")
    held = with_status(held, profiles)
    return held.groupBy(
        F.col("ApptYearMonth").alias("YearMonth"), F.col("financial_class").alias("FinancialClass")
    ).agg(
        F.count(F.lit(1)).alias("Visits"),
        F.count_if(F.col("_status").isin(*TAKEN_PLACE_STATUSES)).alias("CompletedVisits"),
    )


def encounter_type_volume(encounters: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Encounters held (count = 1) and not held per month, stored type and patient class."""
    enc = with_calendar(encounters.where(F.col("encounter_key") > 0), date_dim, "date_key", "Encounter", how="left")
    held = F.col("count") == 1
    return enc.groupBy(
        F.col("EncounterYearMonth").alias("YearMonth"),
        F.col("type").alias("EncounterType"),
        F.col("patient_class").alias("PatientClass"),
    ).agg(
        F.count_if(held).alias("Held"),
        F.count_if(F.coalesce(~held, F.lit(True))).alias("NotHeld"),
    )


def app_visit_share(visits: DataFrame, providers: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Share of visits whose provider has a current advanced-practice version, per department and month."""
    app_keys = (
        current_providers(providers)
        .where(F.col("APPFlag") == 1)
        .select(F.col("ProviderDurableKey").alias("_app"))
        .distinct()
    )
    held = with_calendar(visits.where(F.col("count") == 1), date_dim, "appointment_date_key", "Appt")
    held = held.join(
        bounded_broadcast(app_keys), F.col("primary_visit_provider_durable_key") == F.col("_app"), "left"
    )
    out = held.groupBy(F.col("department_key").alias("DepartmentKey"), F.col("ApptYearMonth").alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("Visits"), F.count("_app").alias("AppVisits")
    )
    return out.withColumn("AppShare", (F.col("AppVisits") / F.col("Visits")).cast("double"))


def appointment_status_mix(visits: DataFrame, profiles: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Visit counts by stored appointment status per department and month."""
    dated = with_calendar(visits, date_dim, "appointment_date_key", "Appt")
    dated = with_status(dated, profiles)
    return dated.groupBy(
        F.col("department_key").alias("DepartmentKey"),
        F.col("ApptYearMonth").alias("YearMonth"),
        F.col("_status").alias("AppointmentStatus"),
        F.col("_profile").isNotNull().alias("HasProfile"),
    ).agg(F.count(F.lit(1)).alias("Visits"))


def no_show_rate_by_provider(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each provider's no-show rate among visits with an exact outcome status."""
    outcome = with_status(visits, profiles, "inner").where(F.col("_status").isin(*OUTCOME_STATUSES))
    out = outcome.groupBy(F.col("primary_visit_provider_durable_key").alias("ProviderDurableKey")).agg(
        F.count(F.lit(1)).alias("OutcomeVisits"), F.count_if(F.col("_status") == NO_SHOW).alias("NoShows")
    )
    return out.withColumn("NoShowRate", (F.col("NoShows") / F.col("OutcomeVisits")).cast("double"))


def open_encounter_backlog(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per provider: visits that took place but are still open, and the oldest appointment date key."""
    open_visits = completed_visits(visits, profiles).where(
        (F.col("closed") == 0)
        & F.col("encounter_type").isNotNull()
        & (F.col("encounter_type") != HOSPITAL_ENCOUNTER)
    )
    return open_visits.groupBy(F.col("primary_visit_provider_durable_key").alias("ProviderDurableKey")).agg(
        F.count(F.lit(1)).alias("OpenEncounters"),
        F.min("appointment_date_key").alias("OldestAppointmentDateKey"),
    )


def visits_without_charges(visits: DataFrame, profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed visits whose encounter has no current charge line at all."""
    charged = current_charges(transactions).select("encounter_key").distinct()
    return completed_visits(visits, profiles).join(charged, "encounter_key", "left_anti").select(
        "encounter_key",
        "appointment_date_key",
        "department_key",
        "primary_visit_provider_durable_key",
        "encounter_type",
        "visit_type",
    )


def patient_visit_history(encounters: DataFrame) -> DataFrame:
    """Per patient: encounters held, first and last date key, distinct departments and providers."""
    held = encounters.where((F.col("encounter_key") > 0) & (F.col("count") == 1))
    return held.groupBy(F.col("patient_durable_key").alias("PatientDurableKey")).agg(
        F.count(F.lit(1)).alias("Encounters"),
        F.min("date_key").alias("FirstDateKey"),
        F.max("date_key").alias("LastDateKey"),
        F.count_distinct("department_key").alias("Departments"),
        F.count_distinct("provider_durable_key").alias("Providers"),
    )


def frequent_no_show_patients(visits: DataFrame, profiles: DataFrame, min_no_shows: int = 3) -> DataFrame:
    """Patients with at least ``min_no_shows`` visits whose status is exactly 'No Show'."""
    no_shows = with_status(visits.where(F.col("patient_durable_key") > 0), profiles, "inner").where(
        F.col("_status") == NO_SHOW
    )
    out = no_shows.groupBy(F.col("patient_durable_key").alias("PatientDurableKey")).agg(
        F.count(F.lit(1)).alias("NoShows"), F.max("appointment_date_key").alias("LastNoShowDateKey")
    )
    return out.where(F.col("NoShows") >= min_no_shows)


def daily_visit_volume_moving_average(
    visits: DataFrame, profiles: DataFrame, departments: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Daily completed visits per service area and their trailing seven-day average.

    The window runs over the per-day counts (one row per area and day), with
    a calendar range frame, so days without visits count as 0.
    """
    done = with_calendar(completed_visits(visits, profiles), date_dim, "appointment_date_key", "Appt")
    areas = departments.select(
        F.col("department_key").alias("_dk"), F.col("service_area_epic_id").alias("ServiceAreaEpicId")
    )
    done = done.join(bounded_broadcast(areas), F.col("department_key") == F.col("_dk"), "left")
    daily = done.groupBy("ServiceAreaEpicId", F.col("ApptDate").alias("AppointmentDate")).agg(
        F.count(F.lit(1)).alias("Visits")
    )
    day_number = F.unix_date(F.col("AppointmentDate"))
    w = Window.partitionBy("ServiceAreaEpicId").orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("Avg7", (F.sum("Visits").over(w) / F.lit(7)).cast("double"))


def repeat_visits_within_7_days(
    visits: DataFrame, profiles: DataFrame, date_dim: DataFrame, max_days: int = 7
) -> DataFrame:
    """Completed visits whose next completed visit of the same patient is at most ``max_days`` later.

    Visits are ordered per patient by date, time of day and encounter key.  To
    avoid one window partition per patient (a patient may hold a large share
    of the visits), each visit is placed in its period of ``max_days + 1``
    days and copied into the period before: a next visit within ``max_days``
    lies in the same or the next period, so the window over (patient, period)
    finds it, and a visit with no later row there has no near next visit.
    """
    done = completed_visits(visits.where(F.col("patient_durable_key") > 0), profiles)
    done = with_calendar(done, date_dim, "appointment_date_key", "Appt").select(
        "encounter_key",
        F.col("patient_durable_key").alias("PatientDurableKey"),
        F.col("appointment_date_key").alias("AppointmentDateKey"),
        "appointment_time_of_day_key",
        "ApptDate",
    )
    width = max_days + 1
    period = F.floor(F.unix_date("ApptDate") / width)
    own = done.withColumn("_period", period).withColumn("_own", F.lit(True))
    copy = done.withColumn("_period", period - 1).withColumn("_own", F.lit(False))
    both = own.unionByName(copy)
    w = Window.partitionBy("PatientDurableKey", "_period").orderBy(
        F.asc_nulls_first("ApptDate"), F.asc_nulls_first("appointment_time_of_day_key"), F.asc("encounter_key")
    )
    both = (
        both.withColumn("NextEncounterKey", F.lead("encounter_key").over(w))
        .withColumn("NextAppointmentDateKey", F.lead("AppointmentDateKey").over(w))
        .withColumn("_next_date", F.lead("ApptDate").over(w))
    )
    days = F.datediff(F.col("_next_date"), F.col("ApptDate"))
    return both.where(F.col("_own") & F.col("NextEncounterKey").isNotNull() & (days <= max_days)).select(
        "encounter_key",
        "PatientDurableKey",
        "AppointmentDateKey",
        "NextEncounterKey",
        "NextAppointmentDateKey",
        days.cast("int").alias("DaysBetween"),
    )


def distinct_patients_by_department_month(encounters: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Encounters (exact) and distinct patients (HyperLogLog++ estimate, 1% error) per department and month."""
    held = encounters.where(
        (F.col("encounter_key") > 0) & (F.col("count") == 1) & (F.col("patient_durable_key") > 0)
    )
    held = with_calendar(held, date_dim, "date_key", "Encounter")
    return held.groupBy(
        F.col("department_key").alias("DepartmentKey"), F.col("EncounterYearMonth").alias("YearMonth")
    ).agg(
        F.count(F.lit(1)).alias("Encounters"),
        F.approx_count_distinct("patient_durable_key", 0.01).cast("bigint").alias("Patients"),
    )


def patient_provider_attribution(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each patient's main provider: most completed visits, then the latest visit, then the lower key.

    The choice is a greatest value over one row per patient and provider, so no patient's visits are sorted.
    """
    provider = F.col("primary_visit_provider_durable_key")
    seen = completed_visits(visits.where((F.col("patient_durable_key") >= 1) & (provider >= 1)), profiles)
    pairs = seen.groupBy(F.col("patient_durable_key").alias("PatientDurableKey"), provider.alias("_provider")).agg(
        F.count("*").alias("_n"), F.max("appointment_date_key").alias("_last")
    )
    best = F.max(F.struct("_n", "_last", (-F.col("_provider")).alias("_lower"))).alias("_best")
    return pairs.groupBy("PatientDurableKey").agg(best, F.sum("_n").alias("Visits")).select(
        "PatientDurableKey",
        (-F.col("_best._lower")).alias("ProviderDurableKey"),
        F.col("_best._n").alias("ProviderVisits"),
        "Visits",
        F.col("_best._last").alias("LastDateKey"),
    )


def charge_capture_lag_by_department(visits: DataFrame, profiles: DataFrame, transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Days from completed visits to their first posted charge line, and the visits that have none, per department."""
    first = current_charges(transactions).groupBy("encounter_key").agg(F.to_date(F.min("posted_at")).alias("_posted"))
    done = with_calendar(completed_visits(visits, profiles), date_dim, "appointment_date_key", "Appt", "left")
    lag = F.datediff("_posted", "ApptDate")
    return done.join(first, "encounter_key", "left").withColumn("_lag", lag).groupBy(F.col("department_key").alias("DepartmentKey")).agg(
        F.count("*").alias("CompletedVisits"),
        F.count_if(F.col("_posted").isNull()).alias("UnchargedVisits"),
        F.avg("_lag").alias("AvgLagDays"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _lag)").cast("int").alias("MedianLagDays"),
        F.max("_lag").alias("MaxLagDays"),
    )


def provider_shared_patients(visits: DataFrame, profiles: DataFrame, date_dim: DataFrame, max_days: int = 30) -> DataFrame:
    """Ordered pairs of providers who saw the same patient within ``max_days``, the second after the first.

    Visits are counted per patient, provider and day first.  Days then meet in periods of
    ``max_days``: the second visit lies in the period of the first or the next one, so
    a patient with very many visits is spread over as many join keys as periods.
    """
    done = completed_visits(visits.where((F.col("patient_durable_key") > 0) & (F.col("primary_visit_provider_durable_key") > 0)), profiles)
    dated = with_calendar(done, date_dim, "appointment_date_key", "Appt").withColumn("day", F.unix_date("ApptDate"))
    days = dated.groupBy("patient_durable_key", F.col("primary_visit_provider_durable_key").alias("provider"), "day").agg(F.count("*").alias("n"))
    period = F.floor(F.col("day") / max_days)
    first = days.select("patient_durable_key", period.alias("_period"), F.col("provider").alias("ProviderDurableKey"), F.col("day").alias("_day"), F.col("n").alias("_n"))
    second = days.select("patient_durable_key", F.explode(F.array(period, period - 1)).alias("_period"), F.col("provider").alias("NextProviderDurableKey"), "day", "n")
    apart, pairs = F.col("day") - F.col("_day"), F.col("n") * F.col("_n")
    near = first.join(second, ["patient_durable_key", "_period"]).where(
        apart.between(1, max_days) & (F.col("ProviderDurableKey") != F.col("NextProviderDurableKey"))
    )
    by_patient = near.groupBy("ProviderDurableKey", "NextProviderDurableKey", "patient_durable_key").agg(
        F.sum(pairs).alias("_pairs"), F.sum(pairs * apart).alias("_days")
    )
    return by_patient.groupBy("ProviderDurableKey", "NextProviderDurableKey").agg(
        F.count("*").alias("SharedPatients"), F.sum("_pairs").alias("VisitPairs"), (F.sum("_days") / F.sum("_pairs")).alias("AvgDaysBetween")
    )


def department_visit_forecast(
    visits: DataFrame, profiles: DataFrame, date_dim: DataFrame, month: dt.date = dt.date(2019, 6, 1), since: dt.date = dt.date(2018, 7, 1)
) -> DataFrame:
    """Completed visits that each department can expect on every day of the month that begins on ``month``.

    A department's daily average since ``since`` is spread over the week as the visits of all
    departments are.  Small departments have too few visits for a week of their own.
    """
    dated = with_calendar(completed_visits(visits, profiles), date_dim, "appointment_date_key", "Appt")
    by_day = dated.groupBy(F.col("department_key").alias("DepartmentKey"), F.col("ApptDate").alias("VisitDate")).agg(F.count("*").alias("ActualVisits"))
    by_day = by_day.where((F.col("VisitDate") >= F.lit(since)) & (F.col("VisitDate") < F.add_months(F.lit(month), 1)))
    by_day = written_once(by_day, "visits-by-day")
    learned = by_day.where(F.col("VisitDate") < F.lit(month))
    n_days = (month - since).days
    means = learned.groupBy("DepartmentKey").agg((F.sum("ActualVisits") / n_days).alias("_mean"))
    calendar = Counter((since + dt.timedelta(n)).weekday() for n in range(n_days))
    days_alike = F.element_at(F.create_map(*[F.lit(v) for pair in calendar.items() for v in pair]), F.col("_weekday"))
    weekly = learned.groupBy(F.weekday("VisitDate").alias("_weekday")).agg(F.sum("ActualVisits").alias("_visits"))
    overall = F.sum("_visits").over(Window.partitionBy()) / n_days  # of seven rows at most
    shape = weekly.select("_weekday", (F.col("_visits") / days_alike / overall).alias("_factor"))
    every_day = F.explode(F.sequence(F.lit(month), F.last_day(F.lit(month)))).alias("VisitDate")
    rows = means.select("*", every_day).withColumn("_weekday", F.weekday("VisitDate"))
    rows = rows.join(F.broadcast(shape), "_weekday", "left").join(by_day, ["DepartmentKey", "VisitDate"], "left")
    return rows.select(
        "DepartmentKey",
        "VisitDate",
        F.coalesce("ActualVisits", F.lit(0)).alias("ActualVisits"),
        (F.col("_mean") * F.coalesce("_factor", F.lit(0.0))).alias("ExpectedVisits"),
    )
