"""Apply the amendments in an input directory to the tables saved in an output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.amendments.merge import merge_amendments, initialize_base_table
from wardlens.amendments.occupancy import (
    compare_occupancy,
    refresh_occupancy,
    get_or_create_unamended_occupancy,
)
from wardlens.sources.extracts import Extracts
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.store import TableStore


def merge_admission_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge amendments into the saved admissions table.

    The latest valid amendment for each stay is applied as an upsert or delete, and invalid amendments are
    quarantined. Rerun with the same ``output_dir`` to apply new amendments.
    """
    extracts = Extracts(spark, data_dir)
    store = TableStore(spark, output_dir)
    initialize_base_table(extracts, store)
    with scratch_scope(spark, output_dir):
        return merge_amendments(store, extracts.amendments)


def refresh_daily_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate amendments to the saved daily occupancy table.

    Returns occupancy per date and service before and after all amendments to date, so that published
    figures can be corrected. The job is idempotent.
    """
    extracts = Extracts(spark, data_dir)
    store = TableStore(spark, output_dir)
    initialize_base_table(extracts, store)
    with scratch_scope(spark, output_dir):
        baseline = get_or_create_unamended_occupancy(extracts.admissions, store)
        merge_amendments(store, extracts.amendments)
        return compare_occupancy(baseline, refresh_occupancy(store))
