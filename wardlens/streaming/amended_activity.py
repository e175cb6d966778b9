"""Weekly stay counts, updated incrementally as amendments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.amendments import merge
from wardlens.functions.dates import week_start
from wardlens.sources.clustering import date_cluster_key, integer_cluster_key
from wardlens.sources.schemas import AMENDMENTS, SCHEMAS
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore, quarantine_table_name
from wardlens.sources.validation import REASON
from wardlens.streaming.tables import SEED_BATCH, BatchTable, KeyedTable
from wardlens.streaming.tracker import Tracker


def _contributions(versions: DataFrame, weight: int) -> DataFrame:
    """Return each non-withdrawn stay's contribution to its weekly counts. A weight of -1 retracts it."""
    nights = F.datediff(F.to_date("end_datetime"), F.to_date("start_datetime"))
    count_conditions = {
        "admissions": F.lit(True),
        "day_cases": nights == 0,
        "inpatients": nights > 0,
        "reversed": nights < 0,
        "still_open": nights.isNull(),
    }
    return merge.drop_withdrawn_stays(versions).select(
        week_start("start_datetime").alias("week_start"),
        *(
            F.when(condition, weight).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def _sum_by_week(contributions: DataFrame) -> DataFrame:
    count_cols = contributions.drop("week_start").columns
    return contributions.groupBy("week_start").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


class AmendedActivityTracker(Tracker):
    """Maintains stay counts per admission week as amendments change dates, reclassify stays or withdraw them.

    A new store is first seeded with the stays from the admissions extract and their counts.
    """

    def __init__(self, store: TableStore, name: str, admissions: DataFrame) -> None:
        base_versions = merge.get_base_versions(admissions)
        self.stays = KeyedTable(
            store,
            f"{name}_stays",
            base_versions.schema,
            [merge.STAY_KEY],
            integer_cluster_key(merge.STAY_KEY),
        )
        self.stays.upsert(base_versions, SEED_BATCH)
        weekly_counts = _sum_by_week(_contributions(self.stays.read(), 1))
        self.weeks = KeyedTable(
            store,
            name,
            weekly_counts.schema,
            ["week_start"],
            date_cluster_key("week_start"),
        )
        self.weeks.upsert(weekly_counts, SEED_BATCH)
        self.invalid = BatchTable(
            store,
            quarantine_table_name(name),
            f"{SCHEMAS[AMENDMENTS].toDDL()}, {REASON} string",
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stays.has(batch_id):
            return
        self.invalid.append(merge.get_invalid_amendments(batch_df), batch_id)
        amendments = materialize(merge.get_latest_amendments(batch_df))
        old_versions = materialize(
            self.stays.matching(amendments.select(merge.STAY_KEY))
        )
        new_versions = merge.latest_versions(old_versions.unionByName(amendments))

        deltas = materialize(
            _sum_by_week(
                _contributions(old_versions, -1).unionByName(
                    _contributions(new_versions, 1)
                )
            )
        )
        weekly_counts = _sum_by_week(self.weeks.read(near=deltas).unionByName(deltas))
        is_empty = F.col("admissions") == 0
        self.weeks.upsert(
            weekly_counts.where(~is_empty),
            batch_id,
            removed=weekly_counts.where(is_empty),
        )
        self.stays.upsert(new_versions, batch_id)
