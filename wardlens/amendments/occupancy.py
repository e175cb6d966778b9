"""Incrementally maintain a daily occupancy table from the amended admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.amendments.merge import (
    AMENDED_STAYS_TABLE,
    STAY_KEY,
    get_base_versions,
    drop_withdrawn_stays,
    read_latest_versions,
)
from wardlens.functions.arithmetic import sum_or_zero
from wardlens.operators.intervals import fill_open_end, interval_census
from wardlens.sources.files import Location
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore

DAILY_OCCUPANCY_TABLE = "daily_occupancy"
UNAMENDED_OCCUPANCY_TABLE = "daily_occupancy_unamended"

SERVICE_DAY_KEY = ["date", "hospital_service"]


def _get_occupancy_intervals(versions: DataFrame, weight: int) -> DataFrame:
    """Return the first and last day of each non-withdrawn stay. Open stays end at the latest admission date."""
    stays = drop_withdrawn_stays(versions)
    return stays.select(
        STAY_KEY,
        "hospital_service",
        F.unix_date(F.to_date("start_datetime")).alias("first_day"),
        F.unix_date(
            F.to_date(fill_open_end(stays, "end_datetime", "start_datetime"))
        ).alias("last_day"),
        F.col("end_datetime").isNull().alias("is_open"),
        F.lit(weight).alias("weight"),
    )


def _sum_daily_occupancy(intervals: DataFrame, output_column: str) -> DataFrame:
    census = interval_census(
        intervals,
        ["hospital_service"],
        F.col("first_day"),
        F.col("last_day"),
        weight=F.col("weight"),
    )
    return census.select(
        F.date_from_unix_date("tick").alias("date"),
        "hospital_service",
        F.col("present").alias(output_column),
    )


def compute_daily_occupancy(versions: DataFrame) -> DataFrame:
    """Compute patient-days per occupied date and service from all stays."""
    return _sum_daily_occupancy(_get_occupancy_intervals(versions, 1), "patient_days")


def compute_occupancy_delta(old_stays: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Compute the change in occupancy between two snapshots of the stays.

    Only stays whose amendment changed and open stays, which lengthen as newer admissions arrive, can
    affect the result. Their old intervals are subtracted and their new intervals added.
    """
    amended_keys = (
        old_stays.unionByName(new_stays)
        .where(F.col("amendment_id").isNotNull())
        .groupBy(STAY_KEY)
        .agg(
            (
                (F.count("*") == 1) | (F.min("amendment_id") != F.max("amendment_id"))
            ).alias("is_amended")
        )
        .where("is_amended")
    )
    intervals = (
        _get_occupancy_intervals(old_stays, -1)
        .unionByName(_get_occupancy_intervals(new_stays, 1))
        .join(materialize(amended_keys), STAY_KEY, "left")
    )
    return _sum_daily_occupancy(
        intervals.where(F.col("is_amended") | F.col("is_open")), "difference"
    )


def _get_last_processed_version(store: TableStore) -> int | None:
    """Return the stays table version last used for occupancy, if it matches the current extract and still exists."""
    stamp = store.stamp(DAILY_OCCUPANCY_TABLE)
    if stamp is None:
        return None
    version = int(stamp)
    is_same_extract = store.commit(AMENDED_STAYS_TABLE, version).stamp == store.stamp(
        AMENDED_STAYS_TABLE
    )
    paths_exist = all(
        Location(store.spark, path).exists()
        for path in store.paths(AMENDED_STAYS_TABLE, version)
    )
    return version if is_same_extract and paths_exist else None


def initialize_occupancy(store: TableStore) -> None:
    """Compute and save occupancy in full, unless an existing table can be refreshed incrementally."""
    if _get_last_processed_version(store) is None:
        version = store.commit(AMENDED_STAYS_TABLE).version
        store.save(
            DAILY_OCCUPANCY_TABLE,
            compute_daily_occupancy(read_latest_versions(store, version)),
            stamp=str(version),
        )


def get_or_create_unamended_occupancy(
    admissions: DataFrame, store: TableStore
) -> DataFrame:
    """Return occupancy before any amendments. It is saved once per extract, so later runs share the same baseline."""
    stamp = store.stamp(AMENDED_STAYS_TABLE)
    if store.stamp(UNAMENDED_OCCUPANCY_TABLE) != stamp:
        if (
            store.read(AMENDED_STAYS_TABLE)
            .where(F.col("amendment_id").isNotNull())
            .isEmpty()
        ):
            occupancy = refresh_occupancy(store)
        else:
            occupancy = compute_daily_occupancy(get_base_versions(admissions))
        store.save(UNAMENDED_OCCUPANCY_TABLE, occupancy, stamp=stamp)
    return store.read(UNAMENDED_OCCUPANCY_TABLE)


def refresh_occupancy(store: TableStore) -> DataFrame:
    """Incrementally refresh the occupancy table from the saved stays, and return it.

    The table's stamp records the last processed version of the stays table, which makes the refresh idempotent.
    """
    initialize_occupancy(store)
    processed_version = _get_last_processed_version(store)
    latest_version = store.commit(AMENDED_STAYS_TABLE).version
    if processed_version != latest_version:
        delta = compute_occupancy_delta(
            read_latest_versions(store, processed_version),
            read_latest_versions(store, latest_version),
        )
        combined = store.read(DAILY_OCCUPANCY_TABLE).unionByName(
            delta.withColumnRenamed("difference", "patient_days")
        )
        totals = combined.groupBy(*SERVICE_DAY_KEY).agg(
            F.sum("patient_days").alias("patient_days")
        )
        store.save(
            DAILY_OCCUPANCY_TABLE,
            totals.where(F.col("patient_days") > 0),
            stamp=str(latest_version),
        )
    return store.read(DAILY_OCCUPANCY_TABLE)


def compare_occupancy(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both patient-day counts and their ``difference`` for each date and service in either table."""
    total_before = sum_or_zero("patient_days_before")
    total_after = sum_or_zero("patient_days")
    return (
        before.withColumnRenamed("patient_days", "patient_days_before")
        .unionByName(after, allowMissingColumns=True)
        .groupBy(*SERVICE_DAY_KEY)
        .agg(
            total_before.alias("patient_days_before"),
            total_after.alias("patient_days"),
            (total_after - total_before).alias("difference"),
        )
    )
