"""Streaming jobs that process the available files and return the persisted result.

Rerun a job with the same ``output_dir`` to process newly arrived files. Processing is exactly-once,
whether the previous run completed or was interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.datasets.medication import filter_drug_orders
from wardlens.functions.dates import month_start
from wardlens.plans.study import Study
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.schemas import (
    ADMISSIONS,
    AMENDMENTS,
    DOSES,
    ORDERS,
    THERAPEUTIC_CLASS,
)
from wardlens.sources.scratch import scratch_scope
from wardlens.streaming import transforms
from wardlens.streaming.amended_activity import AmendedActivityTracker
from wardlens.streaming.courses import CourseTracker
from wardlens.streaming.dose_counts import ClassDoseTracker, StayDoseTracker
from wardlens.streaming.feeds import DEFAULT_FEED, FeedOptions, Feeds
from wardlens.streaming.first_dose import FirstDoseTracker, union_orders_and_doses
from wardlens.streaming.tables import KeyedTable


def stream_order_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Write incoming orders to Parquet, partitioned by route.

    Incomplete rows go to ``rejected`` and non-drug entries to ``denied``; the rest are routed by order
    mode. Returns the number of orders written per route and month.
    """
    feeds = Feeds(spark, data_dir, output_dir, [ORDERS], feed)
    routed_orders = transforms.route_orders(feeds.read(ORDERS), settings.drugs)
    output_path = feeds.folder("routed_orders")
    feeds.run(
        routed_orders.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_path),
        "routed_orders",
    )
    return (
        spark.read.schema(routed_orders.schema)
        .parquet(output_path)
        .groupBy("route", month_start("start_datetime").alias("month_start"))
        .agg(F.count("*").alias("n_orders"))
    )


def stream_daily_class_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Maintain dose counts by date and therapeutic class.

    Identical rows are deduplicated across all batches, and late doses are counted by event date.
    """
    feeds = Feeds(spark, data_dir, output_dir, [DOSES], feed)
    with scratch_scope(spark, output_dir):
        tracker = ClassDoseTracker(
            feeds.store,
            "daily_class_doses",
            filter_drug_orders(feeds.extracts.orders, settings.drugs),
        )
        feeds.run(tracker.follow(feeds.read(DOSES), output_dir), "daily_class_doses")
    return tracker.counts.read()


def stream_stay_dose_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Maintain dose totals for each cleaned stay.

    A dose counts towards every stay whose interval contains it. Unmatched doses are written to
    ``stay_dose_totals_unlinked_doses``.
    """
    feeds = Feeds(spark, data_dir, output_dir, [DOSES], feed)
    with scratch_scope(spark, output_dir):
        tracker = StayDoseTracker(
            feeds.store,
            "stay_dose_totals",
            Study(spark, data_dir, settings).detailed_stays,
        )
        feeds.run(tracker.follow(feeds.read(DOSES), output_dir), "stay_dose_totals")
    return tracker.totals.read().drop("dates", "admitted")


def stream_rolling_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Maintain rolling admission counts per service.

    By default, the window covers the seven calendar days centred on each date.
    """
    feeds = Feeds(spark, data_dir, output_dir, [ADMISSIONS], feed)
    counts = transforms.rolling_admissions(
        feeds.read(ADMISSIONS), settings.rolling_width
    )
    table = KeyedTable(
        feeds.store, "rolling_admissions", counts.schema, ["hospital_service", "date"]
    )
    feeds.run(table.follow(counts), "rolling_admissions")
    return table.read()


def stream_amended_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Maintain weekly stay counts as amendments arrive.

    Counts are seeded from the admissions extract. An amended stay is retracted from its previous week and
    category, and stale versions that arrive late are ignored.
    """
    feeds = Feeds(spark, data_dir, output_dir, [ADMISSIONS, AMENDMENTS], feed)
    tracker = AmendedActivityTracker(
        feeds.store, "amended_weekly_activity", feeds.extracts.admissions
    )
    feeds.run(
        tracker.follow(feeds.read(AMENDMENTS), output_dir), "amended_weekly_activity"
    )
    return tracker.weeks.read()


def stream_antimicrobial_courses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Maintain a table of antimicrobial courses.

    A patient's doses of one drug at most 48 hours apart form a course, and ``needs_review`` is set once it has lasted
    72 hours.
    """
    feeds = Feeds(spark, data_dir, output_dir, [DOSES], feed)
    orders = feeds.extracts.orders.where(
        F.col(THERAPEUTIC_CLASS) == settings.drugs.antimicrobial_class
    )
    with scratch_scope(spark, output_dir):
        tracker = CourseTracker(feeds.store, "antimicrobial_courses", drugs=orders)
        feeds.run(
            tracker.follow(feeds.read(DOSES), output_dir), "antimicrobial_courses"
        )
    return tracker.courses.read()


def stream_time_to_first_dose(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedOptions = DEFAULT_FEED,
) -> DataFrame:
    """Maintain the wait time from each inpatient order to its first dose.

    The wait time is null until a matching dose given within 24 hours of the order has arrived.
    """
    feeds = Feeds(spark, data_dir, output_dir, [ORDERS, DOSES], feed)
    tracker = FirstDoseTracker(feeds.store, "time_to_first_dose")
    feeds.run(
        tracker.follow(
            union_orders_and_doses(feeds.read(ORDERS), feeds.read(DOSES)), output_dir
        ),
        "time_to_first_dose",
    )
    return tracker.waits.read()
