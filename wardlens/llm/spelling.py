"""Score how well a text matches a language's spelling, to detect texts that are in no known language.

A language's common trigrams are the byte trigrams that contain a letter and meet a minimum document frequency. Using
document frequency rather than term frequency prevents a few mislabelled or very long texts from skewing the model.
A text's score is the fraction of its trigrams that are common, which is near 0 for other scripts and for gibberish.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import split_into_blocks, sanitize_text
from wardlens.operators.joins import LookupTable
from wardlens.sources.scratch import materialize

# Trigrams are hashed to this many bits, so each language takes 32 KB regardless of corpus size.
_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinel bucket for trigrams with no letter. Every text ends in one, so its count equals the document count.
_NO_LETTER = 0


@dataclass(frozen=True)
class SpellingModel:
    """Common-trigram bitmaps. ``usual`` has one row per entry in ``languages``, plus a zero row for unknown ones."""

    languages: list[str]
    usual: np.ndarray

    def fit(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1 against its paired language, or 0 if it has no letters. Nulls are not allowed."""
        buckets = _hash_trigrams(texts)
        language_ids = (
            pc.index_in(languages, pa.array(self.languages, pa.string()))
            .fill_null(len(self.languages))
            .to_numpy()
        )
        is_common = (
            self.usual[np.repeat(language_ids, buckets.lengths), buckets.values >> 3]
            >> (buckets.values & 7).astype(np.uint8)
            & 1
        )
        return Ragged(is_common, buckets.offsets).sums() / Ragged(
            buckets.values != _NO_LETTER, buckets.offsets
        ).sums().clip(1)


def fit_spelling_model(
    documents: DataFrame, languages: Sequence[str], min_share: float = 0.01
) -> SpellingModel:
    """Fit a spelling model on the full text of every row whose ``lang`` is in ``languages``.

    A trigram is common if it appears in at least ``min_share`` of a language's documents, and in at least two of
    them unless the language has only one.
    """
    known_languages = pa.array(languages, pa.string())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.append_column(
                "language", pc.index_in(batch["lang"], known_languages)
            ).drop_null()
            block_counts = [
                _count_document_frequencies(batch[rows])
                for rows in split_into_blocks(batch["text"])
            ]
            if block_counts:
                batch_counts = (
                    pa.Table.from_batches(block_counts)
                    .group_by("key", use_threads=False)
                    .aggregate([("texts", "sum")])
                )
                yield from batch_counts.rename_columns(
                    {"texts_sum": "texts"}
                ).to_batches()

    labelled = documents.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    counts = (
        labelled.mapInArrow(count_trigrams, "key long, texts long")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"))
    )
    bucket = F.col("key") % (1 << _BUCKET_BITS)
    counts = materialize(
        counts.select(
            F.shiftright("key", _BUCKET_BITS).alias("language"),
            bucket.alias("cell"),
            "texts",
        )
    )
    totals = counts.where(F.col("cell") == _NO_LETTER).select(
        "language", F.col("texts").alias("all_texts")
    )
    min_doc_count = F.greatest(
        F.col("all_texts") * min_share, F.least("all_texts", F.lit(2))
    )
    counts = LookupTable(totals, ["language"]).join_to(
        counts.where(F.col("cell") != _NO_LETTER), "inner"
    )
    language_ids, buckets = map(
        np.asarray,
        counts.where(F.col("texts") >= min_doc_count)
        .select("language", "cell")
        .toArrow()
        .columns,
    )
    bitmaps = np.zeros((len(languages) + 1, 1 << _BUCKET_BITS - 3), np.uint8)
    np.bitwise_or.at(
        bitmaps, (language_ids, buckets >> 3), (1 << (buckets & 7)).astype(np.uint8)
    )
    return SpellingModel(list(languages), bitmaps)


def _count_document_frequencies(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count the documents (``texts``) for each ``key``, which packs a language ID and a hash bucket."""
    distinct_buckets = _hash_trigrams(block["text"]).as_sets()
    language_ids = np.repeat(
        block["language"].to_numpy().astype(np.int64), distinct_buckets.lengths
    )
    return pa.record_batch(
        list(
            np.unique(
                language_ids << _BUCKET_BITS | distinct_buckets.values,
                return_counts=True,
            )
        ),
        ["key", "texts"],
    )


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return one trigram bucket per byte of each lowercased, space-padded text. Non-ASCII bytes count as letters."""
    space = pa.scalar(" ", texts.type)
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), space, pa.scalar("", texts.type)
        )
    )
    data = np.append(np.maximum(padded.values, ord(" ")), np.zeros(3, np.uint8))
    buckets = (
        np.ndarray(len(padded.values), "<u4", data, strides=(1,)) & 0xFFFFFF
    ) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    np.maximum(buckets, _NO_LETTER + 1, out=buckets)
    buckets[~(is_letter[:-3] | is_letter[1:-2] | is_letter[2:-1])] = _NO_LETTER
    buckets[padded.offsets[1:, None] - [1, 2]] = _NO_LETTER
    return Ragged(buckets, padded.offsets)
