"""Skew handling based on row counts: hot key detection, join salting and partition sizing.

Adaptive query execution measures skew in compressed bytes. Duplicate rows compress to almost nothing, so it
can miss a key that accounts for a third of the rows. These operators count rows instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import nested_literal
from wardlens.sources.scratch import materialize

# Groups with fewer rows than this are not worth splitting. The session setting overrides it.
MIN_SPLIT_ROWS = 10_000
MIN_SPLIT_ROWS_SETTING = "spark.wardlens.minSplitRows"

# Approximate row limit per task for steps that hold their rows in memory. The session setting overrides it.
MAX_TASK_ROWS = 500_000
MAX_TASK_ROWS_SETTING = "spark.wardlens.maxTaskRows"

SALT = "_salt"

_SLOTS_PER_TASK = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def target_rows_per_task(df: DataFrame, total_rows: float) -> float:
    """Return the target row count per task. A key with more rows than this is hot."""
    min_rows = int(
        df.sparkSession.conf.get(MIN_SPLIT_ROWS_SETTING, str(MIN_SPLIT_ROWS))
    )
    return max(min_rows, total_rows / get_shuffle_partitions(df), 1)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Spread high-fan-out rows over all shuffle partitions. Based on input size alone, Spark would use too few."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], total_rows: float
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``total_rows``. Assumes there are no hot keys.

    Spark sizes partitions by compressed bytes, but narrow rows take twenty times that in a sort or hash table.
    Aggregations on these keys then also run only after the shuffle, instead of first buffering all scanned rows.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(
        total_rows / int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))
    )
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _hash_slot(keys: Sequence[str], n_slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """The skewed ``slots`` among the ``n_slots`` hash slots of ``keys``, and the number of ``tasks`` each needs."""

    keys: list[str]
    n_slots: int
    slots: list[int]
    tasks: list[int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> HotKeys | None:
        """Detect keys whose row count or total ``weight`` exceeds the per-task target; return ``None`` if none do.

        Counting per slot rather than per key makes this a plain scan with a small, fixed-size result.
        """
        return cls.find_with_total(df, keys, weight)[0]

    @classmethod
    def find_with_total(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> tuple[HotKeys | None, float]:
        """Like :meth:`find`, but also return the total row count or weight from the same scan."""
        n_slots = get_shuffle_partitions(df) * _SLOTS_PER_TASK
        size = F.count("*") if weight is None else F.sum(weight)
        slot_sizes = dict(df.groupBy(_hash_slot(keys, n_slots)).agg(size).collect())
        total = sum(slot_sizes.values())
        target_size = target_rows_per_task(df, total)
        hot_slots = sorted(
            slot for slot, size in slot_sizes.items() if size > target_size
        )
        tasks = [math.ceil(slot_sizes[slot] / target_size) for slot in hot_slots]
        return cls(list(keys), n_slots, hot_slots, tasks) if hot_slots else None, total

    @property
    def total_tasks(self) -> int:
        """The total number of tasks needed for all hot keys."""
        return sum(self.tasks)

    def tasks_needed(self) -> Column:
        """Return the number of tasks needed for each row's hash slot."""
        by_slot = F.map_from_arrays(
            *(
                nested_literal(values, "array<int>")
                for values in (self.slots, self.tasks)
            )
        )
        return F.coalesce(by_slot[_hash_slot(self.keys, self.n_slots)], F.lit(1))

    def is_hot(self) -> Column:
        """Return true for rows of a hot key, and of the few other keys that hash to the same slot."""
        return self.tasks_needed() > 1


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct row with its count in ``copies``, using :func:`repartition_by_row_count` on ``keys``.

    Intended for mostly distinct rows. Only rows of hot keys are pre-aggregated before the shuffle.
    """

    def sum_copies(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(df.columns).agg(F.sum("copies").alias("copies"))

    hot, total_rows = HotKeys.find_with_total(df, keys)
    counts_df = df.withColumn("copies", F.lit(1))
    if hot:
        counts_df = sum_copies(counts_df.where(hot.is_hot())).unionByName(
            counts_df.where(~hot.is_hot())
        )
    return sum_copies(repartition_by_row_count(counts_df, keys, total_rows))


def _estimate_join_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate join output rows per key as ``work``: the left row count times the right row count (at least 1)."""
    tagged = left.select(*keys, F.lit(True).alias("_own")).unionByName(
        right.select(*keys, F.lit(False).alias("_own"))
    )
    fanout = F.greatest(F.count_if(~F.col("_own")), F.lit(1))
    return tagged.groupBy(*keys).agg(
        (F.count_if("_own").cast("double") * fanout).alias("work")
    )


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], against: DataFrame | None = None
) -> DataFrame:
    """Detect and salt the hot keys on the large side of a join.

    Pass the other side as ``against`` if it can also have many rows per key. Hot keys are then detected by
    their number of join output rows.
    """
    if against is None:
        return add_salt(df, HotKeys.find(df, keys))
    return add_salt(
        df, HotKeys.find(_estimate_join_rows(df, against, keys), keys, F.col("work"))
    )


def add_salt(
    df: DataFrame, hot: HotKeys | None, *, distinct: bool = False
) -> DataFrame:
    """Salt the rows of known hot keys. Return ``df`` unchanged if there are none.

    Duplicate rows differ only by position, which is not deterministic across task retries, so the salted
    rows are materialized. If the caller guarantees ``distinct`` rows, they are salted by row hash instead.
    """
    if hot is None:
        return df
    if distinct:
        return add_salt_by_columns(df, hot, df.columns)
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), hot.tasks_needed())
    salted_df = materialize(df.where(hot.is_hot()).withColumn(SALT, salt))
    return (
        df.where(~hot.is_hot())
        .withColumn(SALT, F.lit(0))
        .unionByName(salted_df)
        .withMetadata(SALT, asdict(hot))
    )


def add_salt_by_columns(
    df: DataFrame, hot: HotKeys | None, columns: Sequence[str]
) -> DataFrame:
    """Salt hot keys by hashing ``columns``, which must distinguish their rows and be stable across task retries."""
    if hot is None:
        return df
    return df.withColumn(
        SALT, F.pmod(F.hash(*columns), hot.tasks_needed())
    ).withMetadata(SALT, asdict(hot))


def replicate_for_salted_join(
    df: DataFrame, salted_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Replicate each row of the unsalted side once per salt value of its key; return the result and the join keys."""
    if SALT not in salted_df.columns:
        return df, list(keys)
    hot = HotKeys(**salted_df.schema[SALT].metadata)
    if not set(hot.keys) <= set(keys):
        raise ValueError(f"Rows salted on {hot.keys} cannot be joined on {list(keys)}")
    cast_df = df.withColumns(
        {key: F.col(key).cast(salted_df.schema[key].dataType) for key in hot.keys}
    )
    return cast_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), hot.tasks_needed() - 1))
    ), [*keys, SALT]
