"""Helpers for joining documents to per-document results."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tasks import sanitize_text
from wardlens.operators.joins import LookupTable, get_max_broadcast_rows
from wardlens.sources.scratch import materialize

# Composite key that identifies a document even when its id is duplicated or null.
DOCUMENT_KEY = ["doc_id", "text_key"]

# Each key sets three of the 64 bits in one Bloom filter cell. At this load, the false positive rate is about 1 in 6.
MAX_KEYS_PER_CELL = 16
_BIT_SHIFTS = (46, 52, 58)


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [document_id(), F.xxhash64(sanitize_text()).alias("text_key")]


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the row in a ``document`` struct to avoid column name collisions in joins."""
    return documents.select(*document_key(), F.struct("*").alias("document"))


def unwrap_with_results(df: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct, adding or overwriting fields from the ``result`` struct."""
    document = F.col("document")
    for name in df.schema["result"].dataType.names:
        document = document.withField(name, F.col("result")[name])
    return df.select(document.alias("document")).select("document.*")


class DocumentLookup(LookupTable):
    """Lookup table for a subset of documents, joined on ``DOCUMENT_KEY`` without shuffling the remaining texts.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast under the same size limit, and
    only documents that pass the filter are shuffled. If there are too many keys even for the filter, all documents
    are shuffled. The join always determines the actual matches, so every strategy gives the same result.
    """

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table, DOCUMENT_KEY)
        self._n_cells = get_max_broadcast_rows(table.sparkSession, columns=2)

    def join_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        if self.is_small or self._filter is None:
            return super().join_to(df, how)
        cell, bits = self._cell_and_bits()
        probed = df.join(F.broadcast(self._filter), cell == F.col("_cell"), "left")
        might_match = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
        candidates, unmatched = (
            probed.where(condition).drop("_cell", "_bits")
            for condition in (might_match, ~might_match)
        )
        joined = super().join_to(candidates, how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )

    @cached_property
    def _filter(self) -> DataFrame | None:
        if self.table.count() > self._n_cells * MAX_KEYS_PER_CELL:
            return None
        cell, bits = self._cell_and_bits()
        return materialize(
            self.table.groupBy(cell.alias("_cell")).agg(F.bit_or(bits).alias("_bits"))
        )

    def _cell_and_bits(self) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*DOCUMENT_KEY)
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        bits = (F.call_function("shiftleft", one, pos) for pos in bit_positions)
        return F.pmod(key_hash, F.lit(self._n_cells)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )


def drop_duplicate_documents(
    documents: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """Return the documents marked ``kept`` by deduplication, with one row per distinct id and text.

    Only dropped or repeated keys are looked up, so the remaining texts do not need to be shuffled.
    """
    key_stats = dedup_results.groupBy(*DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_lookup = DocumentLookup(
        key_stats.where(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    deduplicated = duplicate_lookup.join_to(wrap_with_key(documents), "left_anti")
    if not duplicate_lookup.table.where("kept").isEmpty():
        repeated = (
            duplicate_lookup.join_to(wrap_with_key(documents), "inner")
            .where("kept")
            .drop("kept")
        )
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates(DOCUMENT_KEY))
    return deduplicated.select("document.*")
