from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardlens.operators.joins import force_sort_merge_join
from wardlens.operators.lanes import IS_FIRST_COPY, LANE, LanePartitioner


@pytest.mark.usefixtures("splitting")
@pytest.mark.parametrize("has_hot_key", [False, True])
def test_join_matches_each_event_once_and_balances_partitions_under_period_skew(
    spark, has_hot_key
):
    row_id = F.col("id")
    month = F.when(row_id % 2 == 0, 7).otherwise(row_id % 24).cast("int").alias("month")
    key = (
        F.when(F.lit(has_hot_key) & (row_id % 6 < 4) & (row_id % 2 == 0), -1)
        .otherwise(row_id % 1999)
        .alias("key")
    )
    events_df = spark.range(24_000).select("id", month, key)
    counts_df = events_df.where("month != 1").groupBy("month", "key").count()
    partitioner = LanePartitioner.plan(counts_df, "month", "key", F.col("count"))

    replicated_df, assigned_df = (
        df.withColumn("period", F.col("month")) for df in (counts_df, events_df)
    )
    replicated_df = partitioner.with_copies(replicated_df)
    assigned_df = partitioner.dealt(assigned_df)
    joined_df = (
        force_sort_merge_join(replicated_df)
        .join(assigned_df, [LANE, "period", "key"])
        .withColumn("task", F.spark_partition_id())
    )
    assert collect_sorted_rows(joined_df, "id") == collect_sorted_rows(
        events_df.where("month != 1"), "id"
    )
    assert (
        replicated_df.where(IS_FIRST_COPY).count() == counts_df.count()
        and joined_df.where(F.col("task") != F.col(LANE)).isEmpty()
    )
    assert (
        max(size for _, size in collect_sorted_rows(joined_df.groupBy("task").count()))
        < (2 if has_hot_key else 1.2) * 23_000 / 8
    )
    # The few keys in the same hash bucket as the hot key are also distributed across partitions.
    assert joined_df.select("task", "period").distinct().count() < (
        11 * 8 / 2 if has_hot_key else 11 + 8
    )
