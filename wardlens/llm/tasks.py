"""Shared helpers for operator tasks: text sanitization, size-bounded batching and shared file access."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column

WHITESPACE = " \t\n\v\f\r"

# Bytes of text a task processes at a time. Kept small because intermediate arrays are many times the input size.
BLOCK_BYTES = 1 << 20
# Size limit for operations that benefit from larger batches, such as running BPE merges once per distinct word.
SHARD_BYTES = 8 << 20


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def split_into_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split an array into contiguous slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return split_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_by_size(sizes: np.ndarray, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of rows whose byte ``sizes`` total at most ``max_bytes``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName,
    *extra_columns: Column,
) -> Column:
    """Apply a function to Arrow arrays of the text and any extra columns, one block at a time."""

    def apply_to_blocks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[rows] for column in columns))
                for rows in split_into_blocks(columns[0])
            ]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply_to_blocks, result_type).asNondeterministic()(
        sanitize_text(text), *extra_columns
    )


def shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows with a ``text`` column into shards of up to ``max_bytes``. An oversized block gets its own shard."""
    blocks = (
        batch[rows]
        for batch in batches
        for rows in split_into_blocks(batch["text"], min(max_bytes, BLOCK_BYTES))
    )
    return coalesce_batches(blocks, max_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size stays within ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_shards(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    max_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply a function to Arrow arrays of texts one shard at a time, regardless of Spark's Arrow batch size."""

    def apply_to_shards(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard in shards(
            (pa.record_batch({"text": texts}) for texts in arrays), max_bytes
        ):
            yield function(shard["text"])

    return F.arrow_udf(apply_to_shards, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _slice_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
            len(batch),
        ]
        for start, stop, key in zip(
            boundaries, boundaries[1:], key_values[boundaries[:-1]].tolist()
        ):
            yield key, batch[start:stop]


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by integer ``keys`` into one iterator per key. The groups must be consumed in order."""
    return (
        map(itemgetter(1), group)
        for _, group in groupby(_slice_by_key(batches, keys), itemgetter(0))
    )


def runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each group from ``group_sorted_batches`` into one batch. The caller must bound the group size."""
    return (
        pa.concat_batches(list(group)) for group in group_sorted_batches(batches, keys)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def tasks_can_open(uri: str) -> bool:
    """Return whether Arrow has a filesystem client for this URI, so that Python tasks can read it."""
    try:
        _resolve_filesystem(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def read_shared_parquet(
    uri: str, columns: Sequence[str] | None = None, batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Stream batches from the Parquet files that Spark wrote to a shared directory. For use inside a task."""
    filesystem, directory = _resolve_filesystem(uri)
    paths = sorted(
        file.path
        for file in filesystem.get_file_info(FileSelector(directory))
        if file.extension == "parquet"
    )
    for path in paths:
        with ParquetFile(path, filesystem=filesystem, buffer_size=BLOCK_BYTES) as file:
            yield from file.iter_batches(batch_size, columns=columns, use_threads=False)
