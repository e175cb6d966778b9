"""Incremental processing for results that depend on a stream's full history or that late data can invalidate.

For each micro-batch, a tracker reads only the persisted rows that could be affected, recomputes them
and writes the changes. Each micro-batch uses the batch DataFrame API, so hot keys can be pre-aggregated or
salted, which Spark's stateful streaming operators do not support.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlens.sources.scratch import scratch_scope


class Tracker(ABC):
    """Base class for incrementally updating persisted tables from a stream's micro-batches."""

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. It may be replayed, so write derived tables before the tables they depend on."""

    def follow(
        self, stream: DataFrame, output_dir: str | None = None
    ) -> DataStreamWriter:
        """Return a writer that processes each micro-batch of the stream with this tracker."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession, output_dir):
                self.take_in(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)
