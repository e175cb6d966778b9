"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A directory maps the leading bits of a text's hash to a bucket. An overflowing bucket is split on its next bit, and
the directory doubles when the split exceeds its global depth. Each bucket is a folder of Parquet pages processed by
a single reducer task, which chains texts by hash and compares their bytes. A hash collision never merges two
different texts.

Duplicates are combined map-side before the shuffle, the pages of a bucket skewed by a single text are written by
multiple tasks, and reducers never read member lists. Duplicate groups can therefore be arbitrarily large.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.documents import DOCUMENT_KEY, document_key, drop_duplicate_documents
from wardlens.llm.ragged import lengths_to_offsets
from wardlens.llm.tasks import (
    WHITESPACE,
    split_into_blocks,
    read_shared_parquet,
    group_sorted_batches,
    tasks_can_open,
    sanitize_text,
)
from wardlens.operators.joins import force_sort_merge_join
from wardlens.operators.skew import get_shuffle_partitions
from wardlens.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scratch_table_path,
)

BUCKET_BYTES = 64 * 1024 * 1024
# Caps the directory at four million slots, enough for 256 TB of distinct text with full buckets.
MAX_DEPTH = 22
KEY_BITS = 63

_MIN_BUCKET_BYTES = 256 * 1024
_COMBINE_BYTES = 16 * 1024 * 1024
# Approximate reducer memory per entry (excluding its text) and page space per member.
_ENTRY_BYTES, _MEMBER_BYTES = 400, 16

_ENTRY_SCHEMA = (
    "key long, content binary, size long, best_chars long, best_id long, best_key long, "
    "members array<struct<doc_id: long, text_key: long>>"
)
_OWNER_COLUMNS = [
    "entry",
    "key",
    "content",
    "size",
    "best_chars",
    "best_id",
    "best_key",
]
_GROUP_SCHEMA = (
    "entry long, is_best boolean, keep_id long, group_size long, text_sha256 string"
)


@dataclass(frozen=True)
class HashDirectory:
    """Maps ``depth``-bit prefixes to buckets. ``page_offsets`` holds each bucket's first page, then the page total."""

    slots: np.ndarray
    page_offsets: np.ndarray

    @classmethod
    def grow(cls, loads: np.ndarray, capacity: int) -> HashDirectory:
        """Split buckets until none exceeds ``capacity``, given the load for each of 2 ** n prefixes.

        A bucket that is still over capacity at n bits gets overflow pages instead.
        """
        cumulative_loads = lengths_to_offsets(loads)

        def get_load(prefix: int, depth: int) -> int:
            width = len(loads) >> depth
            return (
                cumulative_loads[(prefix + 1) * width]
                - cumulative_loads[prefix * width]
            )

        slots = np.zeros(1, np.int32)
        buckets = [(0, 0)]
        pending = [0]
        while pending:
            bucket = pending.pop()
            prefix, depth = buckets[bucket]
            if get_load(prefix, depth) <= capacity or 1 << depth == len(loads):
                continue
            if 1 << depth == len(slots):
                slots = np.repeat(slots, 2)
            upper_prefix, width = 2 * prefix + 1, len(slots) >> (depth + 1)
            slots[upper_prefix * width : (upper_prefix + 1) * width] = len(buckets)
            pending += [bucket, len(buckets)]
            buckets[bucket] = (2 * prefix, depth + 1)
            buckets.append((upper_prefix, depth + 1))
        return cls(
            slots,
            lengths_to_offsets(
                [math.ceil(get_load(*bucket) / capacity) for bucket in buckets]
            ).astype(np.int32),
        )

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def locate(self, keys: np.ndarray, writer_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket for each key and the page in that bucket assigned to this writer."""
        buckets = self.slots[keys >> (KEY_BITS - self.depth)]
        first_pages = self.page_offsets[buckets]
        return buckets, first_pages + writer_id % (
            self.page_offsets[buckets + 1] - first_pages
        )


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace; ``text_sha256`` is the digest of that
    normalized form. Null, empty and blank texts form one group. The row with the most code points is kept, with ties
    broken by smallest id (nulls last). Repeated rows each count toward the group size, and at most one is ``kept``.
    Other columns are dropped. Long texts are compared in full, and empty input returns an empty result.

    ``documents`` is scanned twice. Neither ``bucket_bytes`` nor ``key_bits`` affects the result.
    """
    return materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_duplicate_groups(documents, bucket_bytes, key_bits),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the kept row from each ``find_exact_duplicates`` group, preserving all columns."""
    return drop_duplicate_documents(documents, find_exact_duplicates(documents))


def _find_duplicate_groups(
    documents: DataFrame, bucket_bytes: int, key_bits: int
) -> DataFrame:
    spark = documents.sparkSession
    index_location = new_scratch_table_path(spark)
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    directory = _plan_directory(texts, bucket_bytes, key_bits)
    n_pages = int(directory.page_offsets[-1])

    def assign_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _build_entries(batches, key_bits):
            buckets, pages = directory.locate(
                entries["key"].to_numpy(), TaskContext.get().partitionId()
            )
            yield entries.append_column("bucket", pa.array(buckets)).append_column(
                "page", pa.array(pages)
            )

    bucketed_entries = texts.mapInArrow(
        assign_pages, f"{_ENTRY_SCHEMA}, bucket int, page int"
    )
    pages = bucketed_entries.repartitionById(max(n_pages, 1), "page").drop("page")
    pages = pages.withColumn("entry", F.monotonically_increasing_id())
    pages.write.parquet(index_location.path, partitionBy="bucket")

    index_df = spark.read.schema(pages.schema).parquet(index_location.path)
    groups = _resolve_buckets(index_df, index_location.uri, directory)
    members = index_df.select("entry", "members")
    member_rows = members.join(force_sort_merge_join(groups), "entry").select(
        "*", F.posexplode("members").alias("rank", "member")
    )
    is_kept = F.col("is_best") & (F.col("rank") == 0)
    return member_rows.select(
        "member.*", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _resolve_buckets(
    index_df: DataFrame, uri: str, directory: HashDirectory
) -> DataFrame:
    """Resolve each bucket by reading its files directly, or through a shuffle if only Spark can read the storage."""
    has_pages = np.diff(directory.page_offsets) > 0
    n_reducers = min(len(has_pages), get_shuffle_partitions(index_df))

    def resolve_from_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in (
            bucket for batch in batches for bucket in batch["id"].to_pylist()
        ):
            if has_pages[bucket]:
                yield from _resolve_bucket(
                    read_shared_parquet(f"{uri}/bucket={bucket}", _OWNER_COLUMNS)
                )

    def resolve_from_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pages in group_sorted_batches(batches, ["bucket"]):
            yield from _resolve_bucket(pages)

    if tasks_can_open(uri):
        return index_df.sparkSession.range(
            len(has_pages), numPartitions=n_reducers
        ).mapInArrow(resolve_from_files, _GROUP_SCHEMA)
    partitioned = index_df.select("bucket", *_OWNER_COLUMNS).repartitionById(
        n_reducers, "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        resolve_from_shuffle, _GROUP_SCHEMA
    )


def _build_entries(
    batches: Iterator[pa.RecordBatch], key_bits: int
) -> Iterator[pa.RecordBatch]:
    """Build one index entry per distinct normalized text in each block, with members sorted by keep priority."""
    whitespace = WHITESPACE.encode()
    for block in (
        batch[rows]
        for batch in batches
        for rows in split_into_blocks(batch["text"], _COMBINE_BYTES)
    ):
        block = block.append_column(
            "chars", pc.utf8_length(block["text"]).cast(pa.int64())
        )
        priority_order = pc.sort_indices(
            block,
            [("chars", "descending"), *((name, "ascending") for name in DOCUMENT_KEY)],
        )
        text_bytes, rows_by_content = np.asarray(
            block["text"].cast(pa.large_binary())
        ), defaultdict(list)
        for row in priority_order.to_pylist():
            rows_by_content[text_bytes[row].translate(None, whitespace)].append(row)

        offsets = lengths_to_offsets(
            [len(rows) for rows in rows_by_content.values()]
        ).astype(np.int32)
        members = block.drop_columns("text").take(
            [row for rows in rows_by_content.values() for row in rows]
        )
        best_members = members.take(offsets[:-1])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, rows_by_content), np.uint64)
        yield pa.record_batch(
            {
                "key": (hashes >> (64 - key_bits) << (KEY_BITS - key_bits)).view(
                    np.int64
                ),
                "content": pa.array(list(rows_by_content), pa.binary()),
                "size": np.diff(offsets).astype(np.int64),
                "best_chars": best_members["chars"],
                "best_id": best_members["doc_id"],
                "best_key": best_members["text_key"],
                "members": pa.ListArray.from_arrays(
                    offsets, members.select(DOCUMENT_KEY).to_struct_array()
                ),
            }
        )


def _plan_directory(
    texts: DataFrame, bucket_bytes: int, key_bits: int
) -> HashDirectory:
    """Build the directory up front from a key histogram, so that each page is written only once."""

    def estimate_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _build_entries(batches, key_bits):
            sizes = entries["size"].to_numpy()
            lengths = pc.binary_length(entries["content"]).to_numpy()
            prefixes = entries["key"].to_numpy() >> (KEY_BITS - MAX_DEPTH)
            yield pa.record_batch(
                {
                    "prefix": prefixes,
                    "load": lengths + _ENTRY_BYTES + sizes * _MEMBER_BYTES,
                }
            )

    load_sum = F.sum("load").alias("load")
    prefix_loads = materialize(
        texts.mapInArrow(estimate_loads, "prefix long, load long")
        .groupBy("prefix")
        .agg(load_sum)
    )
    total_bytes = prefix_loads.agg(load_sum).first()[0] or 0
    capacity = min(
        bucket_bytes,
        max(2 * total_bytes // get_shuffle_partitions(texts), _MIN_BUCKET_BYTES),
    )
    # A few prefixes per bucket give enough resolution to decide which buckets to split.
    depth = min((total_bytes // capacity).bit_length() + 2, MAX_DEPTH)
    histogram = (
        prefix_loads.groupBy(F.shiftright("prefix", MAX_DEPTH - depth).alias("prefix"))
        .agg(load_sum)
        .toArrow()
    )
    loads = np.zeros(1 << depth, np.int64)
    loads[histogram["prefix"].to_numpy()] = histogram["load"].to_numpy()
    return HashDirectory.grow(loads, capacity)


@dataclass(slots=True)
class _DuplicateGroup:
    """Hash chain node holding a distinct text, its row count and the best-ranked entry so far."""

    content: bytes
    size: int = 0
    best: tuple = (math.inf,)
    keep_id: int | None = None


def _get_or_create_group(
    chain: list[_DuplicateGroup], content: bytes
) -> _DuplicateGroup:
    for group in chain:
        if group.content == content:
            return group
    chain.append(_DuplicateGroup(content))
    return chain[-1]


def _resolve_bucket(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a bucket's entries to duplicate groups, holding only distinct texts and 16 bytes per entry in memory."""
    chains: dict[int, list[_DuplicateGroup]] = defaultdict(list)
    assignments = []
    for page in pages:
        groups = []
        for entry, key, content, size, chars, doc_id, text_key in zip(
            *map(page.to_pydict().get, _OWNER_COLUMNS)
        ):
            group = _get_or_create_group(chains[key], content)
            group.size += size
            rank = (-chars, doc_id is None, doc_id or 0, text_key, entry)
            if rank < group.best:
                group.best, group.keep_id = rank, doc_id
            groups.append(group)
        # Copy the column, since a view would keep the whole page in memory.
        assignments.append((page["entry"].to_numpy().copy(), groups))

    for entries, groups in assignments:
        yield pa.record_batch(
            {
                "entry": entries,
                "is_best": entries == [group.best[-1] for group in groups],
                "keep_id": pa.array([group.keep_id for group in groups], pa.int64()),
                "group_size": [group.size for group in groups],
                "text_sha256": [
                    hashlib.sha256(group.content).hexdigest() for group in groups
                ],
            }
        )
