"""Merge amendments into the saved admissions table.

Each saved row records the amendment that produced it, and withdrawn stays are kept as tombstones.
This makes the result independent of duplicate, late or out-of-order delivery of amendments.
A merge appends only newer versions, and :func:`read_latest_versions` returns the latest for each stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import LookupTable
from wardlens.operators.ordered import last_row_per_key, number_rows
from wardlens.sources.clustering import (
    BUCKET,
    integer_cluster_key,
    cluster_by_bucket,
    filter_matching_buckets,
)
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import ADMISSIONS, AMENDMENTS, STAY_SCHEMA
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore, quarantine_table_name
from wardlens.sources.validation import (
    REASON,
    REQUIRED_COLUMNS,
    filter_valid_rows,
    missing_reason,
    filter_rejected_rows,
)

AMENDED_STAYS_TABLE = "amended_admissions"

STAY_KEY = "encounter_key"
STAY_FIELDS = [name for name in STAY_SCHEMA.names if name != STAY_KEY]

# The latest version takes precedence. Both columns are null for base versions, so any amendment supersedes them.
VERSION_ORDER_COLUMNS = ["changed_at", "amendment_id"]

_REQUIRED_AMENDMENT_COLUMNS = [STAY_KEY, *REQUIRED_COLUMNS]


def get_base_versions(admissions: DataFrame) -> DataFrame:
    """Build each stay's base version from the extract, deduplicating on ``STAY_KEY`` and keeping the last row."""
    return last_row_per_key(
        filter_valid_rows(admissions, _REQUIRED_AMENDMENT_COLUMNS),
        [STAY_KEY],
        ["src_row"],
    ).select(
        STAY_KEY,
        *STAY_FIELDS,
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("amendment_id"),
        F.lit(False).alias("withdrawn"),
    )


def _rejection_reason() -> Column:
    change_type = F.col("change_type")
    change_error = F.when(change_type == "upsert", missing_reason()).when(
        ~change_type.eqNullSafe("delete"), "unknown change_type"
    )
    return F.coalesce(missing_reason([STAY_KEY]), change_error)


def get_invalid_amendments(amendments: DataFrame) -> DataFrame:
    """Return the amendments that fail validation, each with its ``rejection_reason``."""
    return amendments.withColumn(REASON, _rejection_reason()).where(
        F.col(REASON).isNotNull()
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each stay."""
    return last_row_per_key(versions, [STAY_KEY], VERSION_ORDER_COLUMNS)


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest valid amendment for each stay, with the same schema as :func:`get_base_versions`."""
    valid_amendments = amendments.where(_rejection_reason().isNull())
    withdrawn = (F.col("change_type") == "delete").alias("withdrawn")
    return latest_versions(
        valid_amendments.select(
            STAY_KEY, *STAY_FIELDS, *VERSION_ORDER_COLUMNS, withdrawn
        )
    )


def drop_withdrawn_stays(versions: DataFrame) -> DataFrame:
    """Drop withdrawn stays and return the rest, each with the ``amendment_id`` that last changed it."""
    return versions.where(~F.col("withdrawn")).select(
        STAY_KEY, *STAY_FIELDS, "amendment_id"
    )


def amended_admissions(admissions: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the admissions extract with the latest valid amendments applied and all other rows unchanged."""
    latest_amendments = materialize(get_latest_amendments(amendments))
    upserts = number_rows(
        drop_withdrawn_stays(latest_amendments), "src_row", [STAY_KEY]
    )
    upserts = upserts.withColumn(
        "src_row", F.col("src_row") + (admissions.agg(F.max("src_row")).first()[0] or 0)
    )
    unamended = LookupTable(latest_amendments.select(STAY_KEY), [STAY_KEY]).join_to(
        admissions, "left_anti"
    )
    return materialize(unamended.unionByName(upserts.drop("amendment_id")))


def _arranged(versions: DataFrame) -> DataFrame:
    return cluster_by_bucket(versions, integer_cluster_key(STAY_KEY))


def initialize_base_table(extracts: Extracts, store: TableStore) -> None:
    """Initialize the saved table from the admissions extract, unless its stamp matches the extract's fingerprint."""
    fingerprint = extracts.fingerprint([ADMISSIONS])
    if store.stamp(AMENDED_STAYS_TABLE) != fingerprint:
        store.save(
            quarantine_table_name(AMENDED_STAYS_TABLE),
            filter_rejected_rows(extracts.admissions, _REQUIRED_AMENDMENT_COLUMNS),
        )
        store.save(
            AMENDED_STAYS_TABLE,
            _arranged(get_base_versions(extracts.admissions)),
            stamp=fingerprint,
        )


def read_latest_versions(store: TableStore, version: int | None = None) -> DataFrame:
    """Read the latest version of each saved stay. Only amended stays need to be ranked."""
    saved_versions = store.read(AMENDED_STAYS_TABLE, version).drop(BUCKET)
    is_amended = F.col("amendment_id").isNotNull()
    unamended = saved_versions.where(~is_amended).join(
        saved_versions.where(is_amended).select(STAY_KEY), STAY_KEY, "left_anti"
    )
    return unamended.unionByName(latest_versions(saved_versions.where(is_amended)))


def quarantine_invalid(store: TableStore, amendments: DataFrame) -> None:
    """Append invalid amendments to the quarantine table, skipping duplicates."""
    invalid_rows = get_invalid_amendments(amendments)
    quarantine_table = quarantine_table_name(AMENDMENTS)
    new_rows = (
        invalid_rows.subtract(store.read(quarantine_table))
        if store.commit(quarantine_table)
        else invalid_rows.distinct()
    )
    store.append(quarantine_table, new_rows)


def merge_amendments(store: TableStore, amendments: DataFrame) -> DataFrame:
    """Atomically merge a batch of amendments into the saved table, and return the non-withdrawn stays.

    The merge reads only the buckets containing the batch's stays and writes only those that change.
    """
    quarantine_invalid(store, amendments)
    changes = materialize(get_latest_amendments(amendments))
    saved_versions = filter_matching_buckets(
        store.read(AMENDED_STAYS_TABLE), changes, integer_cluster_key(STAY_KEY)
    )
    saved_version_keys = saved_versions.select(
        F.col(STAY_KEY).alias("rival_key"),
        F.struct(*VERSION_ORDER_COLUMNS).alias("rival"),
    )
    is_stale = (F.col("rival_key") == F.col(STAY_KEY)) & (
        F.col("rival") >= F.struct(*VERSION_ORDER_COLUMNS)
    )
    new_versions = materialize(changes.join(saved_version_keys, is_stale, "left_anti"))
    if not new_versions.isEmpty():
        store.append(
            AMENDED_STAYS_TABLE,
            new_versions,
            stamp=store.stamp(AMENDED_STAYS_TABLE),
            tidy=latest_versions,
            arrange=_arranged,
        )
    return drop_withdrawn_stays(read_latest_versions(store))
