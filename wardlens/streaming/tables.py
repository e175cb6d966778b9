"""Persisted tables with exactly-once micro-batch writes.

On restart, Spark may replay the last micro-batch with the same batch ID. Each commit records that
ID, so writes are idempotent: a table skips any batch it has already committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardlens.operators.ordered import last_row_per_key
from wardlens.sources.clustering import cluster_by_bucket, filter_matching_buckets
from wardlens.sources.store import TableStore

# Batch ID used for a table's initial load.
SEED_BATCH = -1

_BATCH, _REMOVED = "_batch", "_removed"


class BatchTable:
    """A table with one append per micro-batch. The optional ``locator`` clustering key enables bucket pruning."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType | str,
        locator: Column | None = None,
    ) -> None:
        self.store = store
        self.name = name
        self.locator = locator
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        last_batch_id = self.store.stamp(self.name)
        return last_batch_id is not None and int(last_batch_id) >= batch_id

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        if not self.has(batch_id):
            self.store.append(
                self.name,
                df,
                stamp=str(batch_id),
                tidy=self._tidy,
                arrange=self._arranged,
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch.

        If ``near`` is given, read only the ``locator`` buckets that its rows map to.
        """
        commit = self.store.commit(self.name)
        if commit is None:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.store.spark.range(1).select(null_cols).limit(0)
        df = self.store.read(self.name, commit.version)
        if near is not None:
            df = filter_matching_buckets(df, near, self.locator)
        return self._current(df if len(commit.folders) == 1 else self._tidy(df)).select(
            self.schema.names
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df if self.locator is None else cluster_by_bucket(df, self.locator)

    def _tidy(self, df: DataFrame) -> DataFrame:
        return df

    def _current(self, compacted_df: DataFrame) -> DataFrame:
        return compacted_df


class KeyedTable(BatchTable):
    """A merge-on-read table. Each batch writes only changed rows, and reads return the latest row per key.

    A key's ``locator`` value must never change, so that all versions of a row are in the same bucket.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        locator: Column | None = None,
    ) -> None:
        super().__init__(store, name, schema, locator)
        self.keys = keys

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Semi-join the current rows to ``lookup_keys`` on all its columns, which must determine the ``locator``."""
        return self.read(near=lookup_keys).join(
            lookup_keys, lookup_keys.columns, "left_semi"
        )

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``removed`` in a single commit."""
        changes = df.select(*self.schema.names, F.lit(False).alias(_REMOVED))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes.withColumn(_BATCH, F.lit(batch_id).cast("long")), batch_id)

    def follow(self, aggregated_stream: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the changed rows of a streaming aggregation."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.has(batch_id):
                # Spark commits aggregation state only if the batch is computed, so force evaluation on replay too.
                batch_df.write.format("noop").mode("append").save()
            self.upsert(batch_df, batch_id)

        return aggregated_stream.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )

    def _tidy(self, df: DataFrame) -> DataFrame:
        return last_row_per_key(df, self.keys, [_BATCH])

    def _current(self, compacted_df: DataFrame) -> DataFrame:
        return compacted_df.where(~F.col(_REMOVED))
