"""Compute the document frequency of each id pair with an external merge sort, and use it to score documents.

1. Each shard's (pair, document) records are sorted by left id, then right id, then document. They are
   radix-partitioned on the low bits of the left id, and each partition is spilled as one zstd run. A run contains a
   directory of its pairs with their record counts, and the document of each record.
2. Each partition's directories are combined by k-way heap merges, in as many passes as ``FAN_IN`` requires. In the
   final pass all pairs with the same left id are contiguous, which gives the maximum count for that id.
3. The runs are streamed against their partition's totals, and the partial document scores are aggregated by shard.

A task processes about ``FAN_IN`` runs at a time, so an id or pair that occurs in every document causes no skew.
The size of a partition's totals is bounded by the two vocabularies, not by the corpus.
"""

from __future__ import annotations

import heapq
import math
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import runs, group_sorted_batches
from wardlens.operators.skew import repartition_for_fanout

RADIX_BITS = 5
FAN_IN = 64

# Each record packs two ids and the document's slot within its shard into one 64-bit integer.
ID_BITS = 20
_SLOT_BITS = 64 - 2 * ID_BITS

RUN_SCHEMA = "radix int, directory binary, slots binary, occurrences binary"
_LANE_KEYS = ["radix", "lane"]

_ENTRY_BATCH_SIZE = 4096


def build_spill_runs(left_ids: Ragged, right_ids: np.ndarray) -> pa.RecordBatch:
    """Build a shard's sorted runs (``RUN_SCHEMA``) from its documents' pairs. Every radix gets a run, even if empty."""
    ids = left_ids.values.astype(np.uint64)
    rotated_ids = (
        ids & (1 << RADIX_BITS) - 1
    ) << ID_BITS - RADIX_BITS | ids >> RADIX_BITS
    records = (rotated_ids << ID_BITS | right_ids.astype(np.uint64)) << _SLOT_BITS
    records |= np.repeat(np.arange(len(left_ids), dtype=np.uint64), left_ids.lengths)
    records, occurrences = np.unique(records, return_counts=True)
    boundaries = np.searchsorted(
        records, np.arange(1, 1 << RADIX_BITS, dtype=np.uint64) << 64 - RADIX_BITS
    )

    def encode_run(
        radix: int, run_records: np.ndarray, run_occurrences: np.ndarray
    ) -> dict:
        directory = np.column_stack(
            np.unique((run_records >> _SLOT_BITS).view(np.int64), return_counts=True)
        )
        slots = (run_records & (1 << _SLOT_BITS) - 1).view(np.int64)
        return {
            "radix": np.int32(radix),
            "directory": zstandard.compress(directory.astype("<i8").tobytes()),
            "slots": _compress_ints(np.diff(slots, prepend=0)),
            "occurrences": _compress_ints(run_occurrences),
        }

    partitions = zip(np.split(records, boundaries), np.split(occurrences, boundaries))
    return pa.RecordBatch.from_pylist(
        [encode_run(radix, *partition) for radix, partition in enumerate(partitions)]
    )


def score_documents(spill_runs: DataFrame) -> DataFrame:
    """Return two sums over pair occurrences for each document (``shard``, ``slot``) that has any pairs.

    ``count_sum`` sums the pairs' document frequencies, and ``n_best`` counts occurrences of pairs with the highest
    frequency for their left id, including ties. ``spill_runs`` is a materialized table with ``shard`` and the
    ``RUN_SCHEMA`` columns.
    """
    n_lanes = max(math.ceil(spill_runs.where(F.col("radix") == 0).count() / FAN_IN), 1)
    totals = _merge_directories(
        spill_runs.select("radix", F.col("shard").alias("lane"), "directory"), n_lanes
    )
    totals = totals.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1)))
    )
    combined = spill_runs.withColumn("lane", _lane("shard", n_lanes)).unionByName(
        totals, allowMissingColumns=True
    )
    totals_first = repartition_for_fanout(combined, *_LANE_KEYS).sortWithinPartitions(
        *_LANE_KEYS, F.asc_nulls_first("shard")
    )
    partial_scores = totals_first.mapInArrow(
        _compute_partial_scores, "shard long, n_best array<long>, count_sum array<long>"
    )
    slot_scores = repartition_for_fanout(partial_scores, "shard").select(
        "shard", F.posexplode(F.arrays_zip("n_best", "count_sum"))
    )
    sums = (F.sum(F.col("col")[name]).alias(name) for name in ("n_best", "count_sum"))
    return slot_scores.groupBy("shard", F.col("pos").alias("slot")).agg(*sums)


def _lane(run_id_col: str, n_lanes: int) -> Column:
    return F.pmod(F.xxhash64(run_id_col), F.lit(n_lanes))


def _merge_directories(directories: DataFrame, n_lanes: int) -> DataFrame:
    """Merge each partition's directories into ``n_lanes`` hash buckets, recursing until one directory remains.

    The final pass also flags the pairs with the maximum count for their left id.
    """

    def merge_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane in runs(batches, _LANE_KEYS):
            merged = heapq.merge(
                *map(_iter_directory_entries, lane["directory"].to_pylist())
            )
            counts = (
                (pair, sum(map(itemgetter(1), entries)))
                for pair, entries in groupby(merged, itemgetter(0))
            )
            directory = _encode_directory(
                counts if n_lanes > 1 else _flag_max_counts(counts)
            )
            yield lane[:1].select(_LANE_KEYS).append_column(
                "directory", pa.array([directory])
            )

    partitioned = repartition_for_fanout(
        directories.withColumn("lane", _lane("lane", n_lanes)), *_LANE_KEYS
    ).sortWithinPartitions(*_LANE_KEYS)
    merged = partitioned.mapInArrow(
        merge_lanes, "radix int, lane long, directory binary"
    )
    return (
        merged
        if n_lanes == 1
        else _merge_directories(merged, math.ceil(n_lanes / FAN_IN))
    )


def _flag_max_counts(
    counts: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, bool]]:
    for _, left_id_group in groupby(counts, lambda entry: entry[0] >> ID_BITS):
        entries = list(left_id_group)
        max_count = max(count for _, count in entries)
        yield from ((pair, count, count == max_count) for pair, count in entries)


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lane in group_sorted_batches(batches, _LANE_KEYS):
        rows = chain.from_iterable(batch.to_pylist() for batch in lane)
        pairs, counts, is_best = _decode_directory_columns(next(rows)["directory"], 3)
        for run in rows:
            run_pairs, n_records = _decode_directory_columns(run["directory"], 2)
            slots = _decompress_ints(run["slots"]).cumsum()
            occurrences = _decompress_ints(run["occurrences"])
            pair_indices = np.searchsorted(pairs, run_pairs)
            scores = {}
            for name, weights in (("n_best", is_best), ("count_sum", counts)):
                sums = np.zeros(slots.max(initial=-1) + 1, np.int64)
                np.add.at(
                    sums,
                    slots,
                    np.repeat(weights[pair_indices], n_records) * occurrences,
                )
                scores[name] = pa.array([sums], pa.list_(pa.int64()))
            yield pa.record_batch({"shard": [run["shard"]], **scores})


def _iter_directory_entries(directory: bytes) -> Iterator[tuple[int, int]]:
    """Yield a directory's (pair, count) entries, decompressing incrementally."""
    entry_struct = struct.Struct("<qq")
    reader = zstandard.ZstdDecompressor().stream_reader(directory)
    while data := reader.read(entry_struct.size * _ENTRY_BATCH_SIZE):
        yield from entry_struct.iter_unpack(data)


def _encode_directory(entries: Iterator[tuple]) -> bytes:
    compressor = zstandard.ZstdCompressor().compressobj()
    chunks = []
    while batch := list(islice(entries, _ENTRY_BATCH_SIZE)):
        chunks.append(compressor.compress(np.array(batch, "<i8").tobytes()))
    return b"".join([*chunks, compressor.flush()])


def _decode_directory_columns(directory: bytes, n_columns: int) -> np.ndarray:
    data = zstandard.ZstdDecompressor().stream_reader(directory).readall()
    return np.frombuffer(data, "<i8").reshape(-1, n_columns).T.copy()


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Small values compress far better with their bytes grouped by position."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.tobytes(),
        "<i4",
    )
