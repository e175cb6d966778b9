"""Outpatient treatment continuity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.medication import filter_drug_orders
from wardlens.functions.dates import on_or_after, period_label, week_start
from wardlens.operators.joins import join_null_safe
from wardlens.operators.series import calendar, repeat_per_level
from wardlens.settings import OUTPATIENT_MODE, StudySettings
from wardlens.sources.schemas import ORDER_MODE, THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize

WEEK_DAYS = 7

CLASS_WEEK = ["drug_class", "week_start"]


def treatment_continuity(orders: DataFrame, settings: StudySettings) -> DataFrame:
    """Count outpatients on each therapeutic class per study week, and how many started, continued, resumed or lapsed.

    An order covers every week from its start to its end. Weekly counts are a running sum of deltas at the
    coverage boundaries, so the cost does not depend on order duration.
    """
    baseline_week = settings.first_monday - timedelta(days=WEEK_DAYS)
    deltas = materialize(
        _coverage_deltas(
            filter_drug_orders(orders, settings.drugs).where(
                F.col(ORDER_MODE) == OUTPATIENT_MODE
            )
        )
        .groupBy(
            "drug_class", F.greatest("week", F.lit(baseline_week)).alias("week_start")
        )
        .agg(
            F.sum("change").alias("change"),
            *(F.count_if(name).alias(name) for name in ("started", "resumed")),
        )
    )
    weeks = calendar(
        orders.sparkSession, "week_start", baseline_week, settings.window_end, WEEK_DAYS
    )
    class_week_spine = repeat_per_level(
        weeks, "week_start", deltas.select("drug_class").distinct(), WEEK_DAYS
    )
    started_or_resumed = F.col("started") + F.col("resumed")
    return (
        join_null_safe(class_week_spine, deltas, CLASS_WEEK)
        .fillna(0)
        .withColumn(
            "patients",
            F.sum("change").over(
                Window.partitionBy("drug_class").orderBy("week_start")
            ),
        )
        .where(on_or_after("week_start", settings.first_monday))
        .select(
            *CLASS_WEEK,
            period_label(
                on_or_after("week_start", settings.cutoff), settings.period_labels
            ).alias("period"),
            "patients",
            "started",
            (F.col("patients") - started_or_resumed).alias("continued"),
            "resumed",
            (started_or_resumed - F.col("change")).alias("lapsed"),
        )
    )


def _coverage_deltas(orders: DataFrame) -> DataFrame:
    """Emit +1 in the first ``week`` an order adds to a patient's coverage, and -1 in the week after it ends."""
    first_week = week_start("start_datetime")
    last_week = week_start(F.greatest("start_datetime", "end_datetime"))
    intervals = orders.groupBy(
        "project_id",
        F.col(THERAPEUTIC_CLASS).alias("drug_class"),
        first_week.alias("first"),
    )
    intervals = intervals.agg(F.date_add(F.max(last_week), WEEK_DAYS).alias("until"))

    # Each window partition has at most one row per week, so its size is bounded by the date range.
    prior_rows = (
        Window.partitionBy("project_id", "drug_class")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.col("covered_until")

    def build_delta(
        week: Column, delta: int, started: Column, resumed: Column
    ) -> Column:
        flags = started.alias("started"), resumed.alias("resumed")
        return F.struct(week.alias("week"), F.lit(delta).alias("change"), *flags)

    start_delta = build_delta(
        F.greatest("first", covered_until),
        1,
        covered_until.isNull(),
        F.col("first") > covered_until,
    )
    end_delta = build_delta(F.col("until"), -1, F.lit(False), F.lit(False))
    return (
        intervals.withColumn("covered_until", F.max("until").over(prior_rows))
        .where(covered_until.isNull() | (F.col("until") > covered_until))
        .select("drug_class", F.inline(F.array(start_delta, end_delta)))
    )
