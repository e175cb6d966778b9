"""Data quality audits for the cleaning and linkage rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import frequent_patients, occupies_a_bed
from wardlens.datasets.linkage import (
    DOSE_TIME,
    PATIENT_DAY_KEY,
    STAY_DAY_KEY,
    salt_events,
    with_demographics,
)
from wardlens.functions.arithmetic import rate
from wardlens.functions.dates import elapsed_time
from wardlens.operators.intervals import daily_coverage, find_overlapping_intervals
from wardlens.operators.joins import join_null_safe, left_join_days
from wardlens.operators.reshape import combinations_table
from wardlens.reports.cohort import admitted_in_window
from wardlens.settings import StudySettings
from wardlens.sources.validation import filter_valid_rows, filter_rejected_rows

LINKAGE_OUTCOMES = (
    "several_stays",
    "one_stay",
    "date_only",
    "outside_stays",
    "no_stay",
)


def cohort_attrition(
    admissions: DataFrame,
    grouped_stays: DataFrame,
    demographics: DataFrame,
    settings: StudySettings,
) -> DataFrame:
    """Count admissions and patients by first matching exclusion rule, with the final cohort as the last step."""
    exclusions = {
        "duplicate": F.col("remaining") > 1,
        "no_days": ~occupies_a_bed(),
        "no_age": F.col("age_years").isNull(),
        f"over_{settings.max_age_years:g}": F.col("age_years") > settings.max_age_years,
        "no_class": F.col("patient_class").isNull(),
        "outside_window": ~admitted_in_window("start_datetime", settings),
    }
    outcomes = ["rejected", "short_repeat", *exclusions, "in_cohort"]
    remaining_outcome = F.coalesce(
        *(F.when(condition, reason) for reason, condition in exclusions.items()),
        F.lit("in_cohort"),
    )

    def build_outcome_struct(outcome: Column, count: Column) -> Column:
        return F.struct(outcome.alias("fate"), count.alias("entries"))

    outcome_structs = F.array(
        build_outcome_struct(F.lit("short_repeat"), F.col("short_repeats")),
        build_outcome_struct(remaining_outcome, F.col("remaining")),
    )
    rejected = filter_rejected_rows(admissions).select(
        "project_id", F.lit("rejected").alias("fate"), F.lit(1).alias("entries")
    )
    counts = (
        with_demographics(grouped_stays, demographics, frequent_patients(admissions))
        .select("project_id", F.inline(outcome_structs))
        .where(F.col("entries") > 0)
        .unionByName(rejected)
        .groupBy("fate")
        .agg(
            F.sum("entries").alias("admissions"),
            F.count_distinct("project_id").alias("patients"),
        )
    )
    step = F.array_position(F.lit(outcomes), F.col("fate")).cast("int").alias("step")
    return (
        combinations_table(admissions.sparkSession, fate=outcomes)
        .join(counts, "fate", "left")
        .fillna(0)
        .select(step, "*")
    )


def drug_lookup_conflicts(classifications: DataFrame, doses: DataFrame) -> DataFrame:
    """Find drug codes with multiple classifications and count the extra dose rows from the join fan-out."""
    conflicts = (
        classifications.groupBy("drug_code")
        .agg(F.count("*").alias("classifications"), F.sum("n_orders").alias("n_orders"))
        .where(F.col("classifications") > 1)
    )
    doses_per_code = (
        filter_valid_rows(doses).groupBy("drug_code").agg(F.count("*").alias("doses"))
    )
    return (
        join_null_safe(conflicts, doses_per_code, ["drug_code"])
        .fillna({"doses": 0})
        .withColumn("extra_rows", F.col("doses") * (F.col("classifications") - 1))
    )


def event_linkage_audit(
    events_by_source: Mapping[str, DataFrame], stays: DataFrame
) -> DataFrame:
    """Count events per source that match one stay, multiple stays, only a stay's date, or no stay.

    Stays are first flattened into non-overlapping intervals, so each event joins to at most one row.
    """
    events = reduce(
        DataFrame.unionByName,
        (
            filter_valid_rows(df).select(
                F.lit(source).alias("source"),
                "project_id",
                F.col("start_datetime").alias("at"),
            )
            for source, df in events_by_source.items()
        ),
    )
    events = salt_events(events.withColumn("date", F.to_date("at")))
    intervals = daily_coverage(
        stays, ["project_id"], "start_datetime", "end_datetime", max_depth=2
    )
    in_interval = (F.col("at") >= F.col("since")) & (F.col("at") < F.col("until"))
    outcome = (
        F.when(F.col("depth") == 2, "several_stays")
        .when(F.col("depth") == 1, "one_stay")
        .when(F.col("depth") == 0, "date_only")
        .when(F.col("has_stay"), "outside_stays")
        .otherwise("no_stay")
    )
    counts = (
        left_join_days(events, intervals, PATIENT_DAY_KEY, in_interval)
        .groupBy("source", "project_id", "depth")
        .agg(F.count("*").alias("n_events"))
        .join(
            stays.select("project_id", F.lit(True).alias("has_stay")).distinct(),
            "project_id",
            "left",
        )
        .groupBy("source", outcome.alias("outcome"))
        .agg(F.sum("n_events").alias("n_events"))
    )
    return (
        combinations_table(
            stays.sparkSession, source=events_by_source, outcome=LINKAGE_OUTCOMES
        )
        .join(counts, ["source", "outcome"], "left")
        .fillna(0)
        .withColumn(
            "share",
            rate("n_events", F.sum("n_events").over(Window.partitionBy("source"))),
        )
    )


def dose_count_reconciliation(stays: DataFrame, stay_doses: DataFrame) -> DataFrame:
    """Reconcile the dose count reported by each stay's orders with the dose rows recorded during the stay."""
    recorded_counts = (
        stay_doses.groupBy(*STAY_DAY_KEY, "drug_code", DOSE_TIME)
        .agg(F.count("*").alias("rows"))
        .groupBy("adms_id")
        .agg(F.sum("rows").alias("recorded"), F.count("*").alias("recorded_distinct"))
    )
    difference = F.col("recorded") - F.col("reported")
    status = (
        F.when(difference > 0, "more_recorded")
        .when(difference < 0, "more_reported")
        .otherwise("equal")
    )
    return (
        stays.select(
            "adms_id",
            "patient_class",
            "tfc_name",
            F.col("total_drugs_admin").alias("reported"),
        )
        .join(recorded_counts, "adms_id", "left")
        .fillna(0, ["recorded", "recorded_distinct"])
        .withColumns({"difference": difference, "status": status})
    )


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Find pairs of overlapping stays for the same patient and compute the overlap duration."""
    intervals = stays.select(
        "adms_id", "project_id", "start_datetime", "end_datetime", "original_end_date"
    )
    overlap_start = F.col("later.start_datetime")
    overlap_end = F.least("earlier.end_datetime", "later.end_datetime")
    return find_overlapping_intervals(
        intervals, ["project_id"], "adms_id", "start_datetime", "end_datetime"
    ).select(
        F.least("earlier.adms_id", "later.adms_id").alias("adms_id_a"),
        F.greatest("earlier.adms_id", "later.adms_id").alias("adms_id_b"),
        "project_id",
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        elapsed_time(overlap_start, overlap_end, "minute").alias("overlap_minutes"),
        (
            F.isnull("earlier.original_end_date") | F.isnull("later.original_end_date")
        ).alias("involves_open_stay"),
    )
