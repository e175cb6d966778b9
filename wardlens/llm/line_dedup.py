"""Line-level deduplication of boilerplate shared across documents, such as menus, notices and signatures.

The distinct lines of the corpus are counted once and stored in shards. Within a shard, a minimal perfect hash maps
each line to a slot in a fingerprint array and a count array, using under six bytes per line.

Documents probe these arrays one block at a time. A block sends each shard one packed array of its distinct line hashes
and receives the repeated ones. There is no line-level join; each document is shuffled once, to join it with the indices
of its lines to drop. A task holds one shard or one block, and even a line present in every document costs only one
probe per block, so the approach scales to any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    wrap_with_key,
    unwrap_with_results,
)
from wardlens.llm.perfect_hash import PerfectHash, build_levels
from wardlens.llm.ragged import Ragged, lengths_to_offsets
from wardlens.llm.tasks import (
    WHITESPACE,
    split_into_blocks,
    coalesce_batches,
    map_texts,
    runs,
    group_sorted_batches,
    to_struct_array,
    sanitize_text,
)
from wardlens.operators.joins import join_null_safe, force_sort_merge_join
from wardlens.operators.skew import (
    salt_hot_keys,
    repartition_for_fanout,
    get_shuffle_partitions,
)
from wardlens.sources.scratch import materialize

LINES_PER_SHARD = 1_000_000
# Approximate size of the hashed lines in one block of documents.
HASH_BLOCK_BYTES = 8 << 20

_SHARD_SCHEMA = "shard int, levels array<binary>, fingerprints binary, counts binary, keepers binary"

_KEY_DTYPE = np.dtype("S16")
# A line's hash, its document frequency, and the largest id among those documents (``keeper``), which retains the line.
_LINE_COUNT_DTYPE = np.dtype(
    [("key", _KEY_DTYPE), ("documents", "<i8"), ("keeper", "<i8")]
)
_PROBE_DTYPE = np.dtype([("key", _KEY_DTYPE)])
_PROBE_RESULT_DTYPE = np.dtype([("key", _KEY_DTYPE), ("keeper", "<i8")])
_NO_KEEPER = np.iinfo(np.int64).min


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating a line as repeated.

    Its key must have at least ``min_chars`` code points and occur in at least ``min_documents`` documents. The key is
    the line with surrounding ASCII whitespace trimmed and A-Z lowercased.
    """

    min_chars: int = 20
    min_documents: int = 3


@dataclass(frozen=True)
class HashedLines:
    """The input ``documents`` and a materialized ``table`` of their line hashes.

    The table has the ``block``, ``lines`` and ``keys`` of each document with eligible lines. Keys are 128-bit hashes.
    Materializing the table keeps block ids stable across reads.
    """

    documents: DataFrame
    rule: LineRule
    table: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, rule: LineRule = LineRule()) -> HashedLines:
        def hash_lines(block: pa.RecordBatch) -> pa.RecordBatch:
            line_indices, keys = _Lines(block["text"]).hashed(rule)
            line_columns = {
                "lines": line_indices.to_lists(),
                "keys": _pack_records(keys, line_indices.offsets),
            }
            return pa.record_batch(
                {name: block[name] for name in DOCUMENT_KEY} | line_columns
            ).filter(line_indices.lengths > 0)

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hashed_batches = (
                hash_lines(batch[rows])
                for batch in batches
                for rows in split_into_blocks(batch["text"])
            )
            for block_id, block in enumerate(
                coalesce_batches(hashed_batches, HASH_BLOCK_BYTES),
                TaskContext.get().partitionId() << 32,
            ):
                yield block.append_column("block", pa.repeat(block_id, len(block)))

        texts_df = documents.select(*document_key(), sanitize_text().alias("text"))
        schema = "doc_id long, text_key long, lines array<int>, keys binary, block long"
        return cls(
            documents, rule, materialize(texts_df.mapInArrow(hash_partition, schema))
        )

    def packs(self, n_shards: int, dtype: np.dtype) -> DataFrame:
        """Return one binary ``pack`` of line count records per ``block`` and ``shard``, projected to ``dtype``."""

        def pack_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in runs(batches, ["block"]):
                line_counts = _count_block_lines(block)
                shards = (_split_keys(line_counts["key"])[:, 0] % n_shards).astype(
                    np.int32
                )
                order = np.argsort(shards, kind="stable")
                shard_ids, packs = _pack_records_by_key(
                    shards[order], line_counts[list(dtype.names)].astype(dtype)[order]
                )
                block_ids = pa.repeat(block["block"][0], len(packs))
                yield pa.record_batch(
                    {"shard": shard_ids, "block": block_ids, "pack": packs}
                )

        return self.table.select("block", "doc_id", "keys").mapInArrow(
            pack_by_shard, "shard int, block long, pack binary"
        )


@dataclass(frozen=True)
class LineIndex:
    """A materialized, sharded index of the distinct lines in a corpus."""

    rule: LineRule
    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, lines: HashedLines) -> LineIndex:
        """Compute the document frequency of each line key and build the index."""
        rule = lines.rule
        n_lines = lines.table.agg(F.sum(F.size("lines"))).first()[0] or 0
        n_shards = max(
            get_shuffle_partitions(lines.table), math.ceil(n_lines / LINES_PER_SHARD)
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packs in runs(batches, ["shard"]):
                arrays = _build_shard_arrays(
                    _merge_line_counts(
                        _unpack_records(packs["pack"], _LINE_COUNT_DTYPE).values
                    ),
                    rule,
                )
                yield pa.record_batch({"shard": packs["shard"][:1], **arrays})

        partitioned_df = (
            lines.packs(n_shards, _LINE_COUNT_DTYPE)
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard")
        )
        return cls(
            rule,
            materialize(partitioned_df.mapInArrow(build_shards, _SHARD_SCHEMA)),
            n_shards,
        )

    def clean(self, lines: HashedLines) -> DataFrame:
        """Drop the indexed corpus's repeated lines from the given documents. See ``drop_repeated_lines``.

        The documents may differ from the indexed ones if they were hashed with the same rule. For unseen lines, the
        fingerprint check has a false positive rate of one in four billion.
        """

        def remove_lines(texts: pa.Array, drop_indices: pa.Array) -> pa.Array:
            return _Lines(texts).without(Ragged.of_lists(drop_indices))

        probed_df = repartition_for_fanout(
            lines.table.unionByName(self._answers(lines), allowMissingColumns=True),
            "block",
        )
        dropped_lines_df = probed_df.sortWithinPartitions("block").mapInArrow(
            _find_lines_to_drop, "doc_id long, text_key long, dropped array<int>"
        )
        # Most crawled documents have a line to drop, so this table grows with the corpus and is not broadcast.
        documents = salt_hot_keys(wrap_with_key(lines.documents), ["doc_id"])
        documents = join_null_safe(
            documents, force_sort_merge_join(dropped_lines_df.distinct()), DOCUMENT_KEY
        )
        cleaned = map_texts(
            remove_lines, _Lines.RESULT, "document.text", F.col("dropped")
        )
        return unwrap_with_results(
            documents.select("document", cleaned.alias("result"))
        )

    def _answers(self, lines: HashedLines) -> DataFrame:
        """Probe the index and return packed repeated line keys and their ``keeper`` ids for each ``block``.

        Each shard's index row is sorted ahead of its probes so that it is loaded first.
        """
        rule = self.rule

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_batches in group_sorted_batches(batches, ["shard"]):
                shard = None
                for batch in shard_batches:
                    if batch["levels"][0].is_valid:
                        shard = _Shard(batch[:1].to_pylist()[0], rule)
                        batch = batch[1:]
                    if shard:
                        probes = _unpack_records(batch["pack"], _PROBE_DTYPE)
                        hit_indices, results = shard.repeated(probes.values["key"])
                        block_ids = batch["block"].to_numpy()[
                            probes.rows_at(hit_indices)
                        ]
                        yield pa.record_batch(
                            list(_pack_records_by_key(block_ids, results)),
                            ["block", "pack"],
                        )

        combined_df = self.shards.unionByName(
            lines.packs(self.n_shards, _PROBE_DTYPE), allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(self.n_shards, "shard")
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", F.asc_nulls_first("block")
        )
        return sorted_df.mapInArrow(probe_shards, "block long, pack binary")


def drop_repeated_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove repeated lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds, and a null or empty text counts as one empty line. A repeated line is retained, with
    all of its occurrences, only under the largest document id that contains it. Every row counts as a document,
    including duplicates. Rows with a null id retain no repeated lines. Texts and lines may have any length; a text
    uses about fifteen times its size in task memory. Existing ``n_lines`` and ``n_dropped`` columns are overwritten,
    and other columns are preserved. Empty input gives an empty result.
    """
    lines = HashedLines.of(documents, rule)
    return LineIndex.build(lines).clean(lines)


class _Lines:
    """A batch of texts split into a flat array of lines with per-text offsets."""

    RESULT = "text string, n_lines long, n_dropped long"

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())

    def hashed(self, rule: LineRule) -> tuple[Ragged, np.ndarray]:
        """Return the per-text indices and key hashes of the lines that meet ``rule.min_chars``."""
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, WHITESPACE))
        is_eligible = pc.utf8_length(keys).to_numpy() >= rule.min_chars
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                np.asarray(keys.filter(is_eligible).cast(pa.large_binary())),
            )
        )
        line_indices = np.arange(len(keys)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        return Ragged(line_indices.astype(np.int32), self.offsets).where(
            is_eligible
        ), np.frombuffer(digests, _KEY_DTYPE)

    def without(self, drop_indices: Ragged) -> pa.Array:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[
            drop_indices.values + np.repeat(self.offsets[:-1], drop_indices.lengths)
        ] = False
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        retained_lines = pa.LargeListArray.from_arrays(
            offsets, self.lines.filter(keep_mask)
        )
        text = pc.binary_join(retained_lines, pa.scalar("\n", self.lines.type))
        n_lines = np.diff(self.offsets)
        return to_struct_array(
            text=text, n_lines=n_lines, n_dropped=n_lines - np.diff(offsets)
        )


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        Ragged(records.view(np.uint8), offsets * records.itemsize)
        .to_binaries()
        .cast(pa.binary())
    )


def _pack_records_by_key(
    sorted_keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and the packed records for each. Inputs must be in ascending key order."""
    unique_keys, counts = np.unique(sorted_keys, return_counts=True)
    return unique_keys, _pack_records(records, lengths_to_offsets(counts))


def _unpack_records(packs: pa.Array, dtype: np.dtype) -> Ragged:
    data = Ragged.of_bytes(packs)
    return Ragged(data.values.view(dtype), data.offsets // dtype.itemsize)


def _split_keys(keys: np.ndarray) -> np.ndarray:
    return np.frombuffer(keys.tobytes(), "<u8").reshape(-1, 2)


def _count_block_lines(block: pa.RecordBatch) -> np.ndarray:
    """Compute the document frequency of each distinct line in a block. Repeats within a document count once."""
    keys = _unpack_records(block["keys"], _KEY_DTYPE).as_sets()
    line_counts = np.ones(len(keys.values), _LINE_COUNT_DTYPE)
    line_counts["key"] = keys.values
    line_counts["keeper"] = np.repeat(
        block["doc_id"].fill_null(_NO_KEEPER).to_numpy(), keys.lengths
    )
    return _merge_line_counts(line_counts)


def _merge_line_counts(line_counts: np.ndarray) -> np.ndarray:
    keys, group_indices = np.unique(line_counts["key"], return_inverse=True)
    merged = np.zeros(len(keys), _LINE_COUNT_DTYPE)
    merged["key"], merged["keeper"] = keys, _NO_KEEPER
    np.add.at(merged["documents"], group_indices, line_counts["documents"])
    np.maximum.at(merged["keeper"], group_indices, line_counts["keeper"])
    return merged


def _fingerprints(key_halves: np.ndarray) -> np.ndarray:
    return key_halves[:, 1].astype(np.uint32)


def _build_shard_arrays(line_counts: np.ndarray, rule: LineRule) -> dict[str, list]:
    """Build the serialised arrays for one shard.

    Counts are capped at ``rule.min_documents``, and ``keeper`` ids are stored only for lines that reach it.
    """
    key_halves = _split_keys(line_counts["key"])
    levels = build_levels(key_halves)
    slot_order = np.argsort(PerfectHash(levels).slots(key_halves))
    counts = np.minimum(line_counts["documents"][slot_order], rule.min_documents)
    return {
        "levels": [levels],
        "fingerprints": [_fingerprints(key_halves)[slot_order].tobytes()],
        "counts": [counts.astype(np.min_scalar_type(rule.min_documents)).tobytes()],
        "keepers": [
            line_counts["keeper"][slot_order][counts == rule.min_documents].tobytes()
        ],
    }


class _Shard:
    """A shard's arrays, loaded for probing."""

    def __init__(self, row: dict, rule: LineRule) -> None:
        self._hash = PerfectHash(row["levels"])
        self._fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
        counts = np.frombuffer(row["counts"], np.min_scalar_type(rule.min_documents))
        self._is_repeated = counts >= rule.min_documents
        self._keepers, self._keepers_before = np.frombuffer(
            row["keepers"], np.int64
        ), lengths_to_offsets(self._is_repeated)

    def repeated(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that match repeated lines, and their ``(key, keeper)`` records."""
        key_halves = _split_keys(keys)
        slots = self._hash.slots(key_halves)
        is_known = (slots >= 0) & (
            self._fingerprints[slots] == _fingerprints(key_halves)
        )
        hit_indices = np.flatnonzero(is_known & self._is_repeated[slots])
        results = np.empty(len(hit_indices), _PROBE_RESULT_DTYPE)
        results["key"], results["keeper"] = (
            keys[hit_indices],
            self._keepers[self._keepers_before[slots[hit_indices]]],
        )
        return hit_indices, results


def _find_lines_to_drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each block's documents to its probe results and yield the line indices to drop per affected document.

    A repeated line is dropped unless the document is its ``keeper``.
    """
    for block in runs(batches, ["block"]):
        probe_results = np.sort(
            _unpack_records(block["pack"].drop_null(), _PROBE_RESULT_DTYPE).values,
            order="key",
        )
        if len(probe_results):
            block = block.filter(block["keys"].is_valid())
            keys = _unpack_records(block["keys"], _KEY_DTYPE)
            candidates = probe_results.take(
                np.searchsorted(probe_results["key"], keys.values), mode="clip"
            )
            doc_ids = block["doc_id"].take(
                np.repeat(np.arange(len(block)), keys.lengths)
            )
            is_keeper = np.asarray(
                pc.equal(doc_ids, pa.array(candidates["keeper"].copy())).fill_null(
                    False
                )
            )
            drop_indices = Ragged.of_lists(block["lines"]).where(
                (candidates["key"] == keys.values) & ~is_keeper
            )
            yield block.select(DOCUMENT_KEY).append_column(
                "dropped", drop_indices.to_lists()
            ).filter(drop_indices.lengths > 0)
