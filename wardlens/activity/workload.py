"""Workload metrics for theatres, prescribers and consultants."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import ENCOUNTER_JOIN_KEY
from wardlens.datasets.linkage import PATIENT_DAY_KEY
from wardlens.datasets.theatre import procedure_minutes, was_performed
from wardlens.functions.arithmetic import rate, sum_or_zero
from wardlens.functions.dates import on_or_after, period_label, week_start
from wardlens.operators.graph import connected_components
from wardlens.operators.joins import join_null_safe, left_join_days, salted_join
from wardlens.operators.pairs import find_repeated_pair_links
from wardlens.operators.reshape import combinations_table, pivot_wide
from wardlens.operators.series import calendar, repeat_per_level, with_working_day
from wardlens.operators.skew import salt_hot_keys
from wardlens.settings import (
    INPATIENT_MODE,
    OTHER_LEVEL,
    OUTPATIENT_MODE,
    StudySettings,
)
from wardlens.sources.schemas import ORDER_MODE
from wardlens.sources.scratch import materialize
from wardlens.sources.validation import filter_valid_rows

# Default pivot columns, as a mapping of column name to specialty.
TRACKED_SPECIALTIES = {
    "oncology": "Oncology",
    "haematology": "Haematology",
    "cardiology": "Cardiology",
    "intensive_care": "Intensive Care",
    "marrow_transplant": "Marrow Transplant",
}

BOOKING_OUTCOMES = ("cancelled", "not_performed", "performed", "unclear")

ORDER_ACTIVITIES = {
    INPATIENT_MODE: "inpatient_orders",
    OUTPATIENT_MODE: "outpatient_orders",
}


def compute_weekly_theatre_use(theatre: DataFrame) -> DataFrame:
    """Count weekly bookings by outcome, and sum procedures and theatre minutes for performed bookings."""
    outcome = (
        F.when(F.col("procedure_cancelled") == 1, "cancelled")
        .when(F.col("procedure_not_performed") == 1, "not_performed")
        .when(was_performed(), "performed")
        .otherwise("unclear")
    )
    has_positive_duration = F.col("end_datetime") > F.col("start_datetime")
    return (
        filter_valid_rows(theatre)
        .groupBy(week_start("start_datetime").alias("week_start"))
        .agg(
            F.count("*").alias("bookings"),
            *(F.count_if(outcome == name).alias(name) for name in BOOKING_OUTCOMES),
            rate(F.count_if(outcome == "cancelled"), F.count("*")).alias(
                "cancelled_share"
            ),
            sum_or_zero(F.when(was_performed(), F.col("number_of_procedures"))).alias(
                "procedures"
            ),
            sum_or_zero(
                F.when(was_performed() & has_positive_duration, procedure_minutes())
            ).alias("theatre_minutes"),
        )
    )


def compute_surgery_backlog(
    hospital_days: DataFrame, operations: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compute operation counts and the cumulative backlog per specialty and week from the cut-off onwards.

    ``usual`` is the specialty's weekly mean before the cut-off, and ``backlog`` is the running sum of shortfalls
    against it. Only complete weeks in the study window are included, and weeks without operations count as 0.

    Each operation is attributed to one of the patient's stays on that date, preferring a stay that contains its
    start time, then the latest admission, then the highest ``adms_id``. Unmatched operations have a null specialty.
    """
    first_week = settings.first_monday
    last_week = settings.last_whole_day - timedelta(days=6)
    operation_start = F.col("start_datetime_theatre")
    operation_key = [*PATIENT_DAY_KEY, "start_datetime_theatre", "count"]
    operation_counts = (
        operations.where(week_start("date").between(first_week, last_week))
        .groupBy(*PATIENT_DAY_KEY, operation_start)
        .count()
    )
    match_priority = F.struct(
        operation_start.between(F.col("start_datetime"), F.col("end_datetime")),
        "start_datetime",
        "adms_id",
    )
    weekly_counts = materialize(
        left_join_days(
            salt_hot_keys(operation_counts, PATIENT_DAY_KEY, against=hospital_days),
            hospital_days,
            PATIENT_DAY_KEY,
            F.lit(True),
        )
        .groupBy(*operation_key)
        .agg(F.max_by("tfc_name", match_priority).alias("tfc_name"))
        .groupBy("tfc_name", week_start("date").alias("week_start"))
        .agg(F.sum("count").alias("operations"))
    )
    weeks = calendar(
        hospital_days.sparkSession, "week_start", first_week, last_week, step_days=7
    )
    grid = repeat_per_level(
        weeks, "week_start", weekly_counts.select("tfc_name").distinct()
    )
    specialty_window = Window.partitionBy("tfc_name")
    is_post_cutoff = on_or_after("week_start", settings.cutoff)
    backlog = F.sum(F.col("usual") - F.col("operations")).over(
        specialty_window.orderBy("week_start")
    )
    return (
        join_null_safe(grid, weekly_counts, ["tfc_name", "week_start"])
        .fillna({"operations": 0})
        .withColumn(
            "usual",
            F.avg(F.when(~is_post_cutoff, F.col("operations"))).over(specialty_window),
        )
        .where(is_post_cutoff)
        .select(
            "tfc_name", "week_start", "operations", "usual", backlog.alias("backlog")
        )
    )


def compute_working_day_activity(
    orders: DataFrame,
    operations: DataFrame,
    holidays: DataFrame,
    settings: StudySettings,
) -> DataFrame:
    """Compute mean daily orders and operations for working and non-working days in each study period."""
    spark = orders.sparkSession
    day_type_key = ["period", "working_day"]
    dates = calendar(spark, "date", settings.window_start, settings.last_whole_day)
    dates = with_working_day(dates, "date", holidays).withColumn(
        "period",
        period_label(on_or_after("date", settings.cutoff), settings.period_labels),
    )
    events = (
        orders.where(F.col(ORDER_MODE).isin(*ORDER_ACTIVITIES))
        .select(
            F.col(ORDER_MODE).alias("activity"),
            F.to_date("start_datetime").alias("date"),
        )
        .replace(ORDER_ACTIVITIES, subset=["activity"])
        .unionByName(operations.select(F.lit("operations").alias("activity"), "date"))
        .join(F.broadcast(dates), "date")
    )
    activities = [*ORDER_ACTIVITIES.values(), "operations"]
    event_counts = events.groupBy("activity", *day_type_key).agg(
        F.count("*").alias("n_events")
    )
    return (
        combinations_table(
            spark,
            activity=activities,
            period=settings.period_labels,
            working_day=[0, 1],
        )
        .join(
            dates.groupBy(*day_type_key).agg(F.count("*").alias("n_days")),
            day_type_key,
            "left",
        )
        .join(event_counts, ["activity", *day_type_key], "left")
        .fillna(0)
        .withColumn("per_day", rate("n_events", "n_days"))
    )


def pivot_weekly_episodes_by_specialty(
    episodes: DataFrame, specialties: Mapping[str, str] = TRACKED_SPECIALTIES
) -> DataFrame:
    """Count episodes by start week, with a column for each of ``specialties``, plus ``other_missing`` and ``total``."""
    specialty = F.when(
        F.col("tfc_name").isin(*specialties.values()), F.col("tfc_name")
    ).otherwise(OTHER_LEVEL)
    episode_weeks = filter_valid_rows(episodes, ["start_datetime"]).select(
        week_start("start_datetime").alias("week_start"), specialty.alias("specialty")
    )
    pivot_columns = {**specialties, "other_missing": OTHER_LEVEL}
    counts = pivot_wide(
        episode_weeks,
        ["week_start"],
        "specialty",
        pivot_columns,
        F.count(F.lit(1)),
        fill=0,
    )
    return counts.withColumn("total", sum(map(F.col, pivot_columns)))


def find_care_teams(episodes: DataFrame) -> DataFrame:
    """Find care teams as connected components, with an edge between consultants who share at least two stays.

    Each team is identified by its lowest consultant code; ``partners`` is the consultant's degree in the graph.
    """
    assignment_key = [*ENCOUNTER_JOIN_KEY, "consultant_code"]
    assignments = materialize(
        filter_valid_rows(episodes, assignment_key).select(assignment_key).distinct()
    )
    edges = materialize(
        find_repeated_pair_links(assignments, ENCOUNTER_JOIN_KEY, "consultant_code")
    )
    degrees = edges.groupBy(F.col("item").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    components = connected_components(edges, "item", "other")
    team_sizes = components.groupBy(F.col("component").alias("team")).agg(
        (F.count("*") + 1).alias("team_size")
    )
    members = materialize(
        assignments.select(F.col("consultant_code").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .join(degrees, "node", "left")
        .withColumn("team", F.coalesce("component", "node"))
    )
    return (
        salted_join(members, team_sizes, ["team"])
        .fillna({"team_size": 1, "partners": 0})
        .select(F.col("node").alias("consultant_code"), "team", "team_size", "partners")
    )
