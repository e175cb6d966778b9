"""Co-partitioning of both sides of a join by period and key, for output that is written partitioned by period.

With plain hash partitioning, every task writes a file for every period. Instead, each period gets a contiguous range
of partitions (lanes) proportional to its workload, and its keys are hashed within it. Hot keys span extra partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import nested_literal
from wardlens.operators.skew import SALT, HotKeys, add_salt, target_rows_per_task
from wardlens.session import run_concurrently

LANE, IS_FIRST_COPY = "_lane", "_is_first_copy"

_HASH_RANGE = 1 << 30


@dataclass(frozen=True)
class LanePartitioner:
    """Assigns rows to ``count`` partitions. ``runs`` maps each integer period to the start and length of its range.

    A join whose keys include ``LANE`` reuses this partitioning without another shuffle.
    """

    period: str
    key: str
    count: int
    runs: dict[int, tuple[float, float]]
    hot: HotKeys | None

    @classmethod
    def plan(
        cls, df: DataFrame, period: str, key: str, workload: Column
    ) -> LanePartitioner:
        """Plan from a materialized table of ``workload`` by period and key. Periods must be few, e.g. months."""
        period_totals = df.groupBy(period).agg(F.sum(workload))
        actions = period_totals.collect, partial(
            HotKeys.find, df, [period, key], workload
        )
        period_sizes, hot_keys = run_concurrently(df.sparkSession, call, actions)
        period_sizes = dict(sorted(period_sizes))
        total_size = max(sum(period_sizes.values()), 1)
        num_partitions = math.ceil(total_size / target_rows_per_task(df, total_size))
        range_lengths = [
            num_partitions * size / total_size for size in period_sizes.values()
        ]
        ranges = dict(
            zip(
                period_sizes, zip(accumulate(range_lengths, initial=0.0), range_lengths)
            )
        )
        return cls(period, key, num_partitions, ranges, hot_keys)

    def dealt(self, events: DataFrame) -> DataFrame:
        """Repartition each row to one ``LANE``. Rows of a period with no workload are hashed across all partitions."""
        return self._sent(add_salt(events, self.hot))

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``LANE`` used by its period and key. ``IS_FIRST_COPY`` flags one replica."""
        salts = (
            F.explode(F.sequence(F.lit(0), self.hot.tasks_needed() - 1))
            if self.hot
            else F.lit(0)
        )
        return self._sent(
            df.withColumn(SALT, salts).withColumn(IS_FIRST_COPY, F.col(SALT) == 0)
        )

    def _sent(self, df: DataFrame) -> DataFrame:
        periods = nested_literal(list(self.runs), "array<int>")
        period_range = F.map_from_arrays(
            periods, nested_literal(list(self.runs.values()), "array<array<double>>")
        )
        period_range = period_range[F.col(self.period)]
        hash_fraction = F.pmod(F.xxhash64(self.key), F.lit(_HASH_RANGE)) / _HASH_RANGE
        base_partition = F.coalesce(
            period_range[0] + period_range[1] * hash_fraction,
            self.count * hash_fraction,
        ).cast("int")
        # Keep the partition ID non-nullable, or the join would evaluate it again in an inferred null filter.
        partition_id = F.coalesce(
            (base_partition + (F.col(SALT) if self.hot else 0)) % self.count, F.lit(0)
        )
        return (
            df.withColumn(LANE, partition_id)
            .drop(SALT, self.period)
            .repartitionById(self.count, LANE)
        )
