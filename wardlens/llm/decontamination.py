"""Benchmark contamination detection in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it tolerates word
substitutions. Benchmark seeds and document seeds are joined on their hashes. Each seed carries its surrounding
words as context, so matches are verified locally and no text is shuffled.

A passage shared by many items, such as a task prompt, is matched once. Passages that belong to the same set of items
form a class, and a membership table maps each class to its items. A common phrase produces a hot seed that occurs in
many distinct passages. Those passages are keyed on their rarer words as well as the seed, so a document that contains
only the phrase joins to none of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.documents import (
    DOCUMENT_KEY,
    DocumentLookup,
    document_key,
    wrap_with_key,
)
from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import split_into_blocks, sanitize_text
from wardlens.llm.words import WordHashes, hash_shingles
from wardlens.operators.joins import LookupTable, salted_join
from wardlens.sources.scratch import materialize

WINDOW_WORDS = 16
MIN_MATCHING_WORDS = 12

# For any 4 substitutions in a 16-word window, at least one of these masks matches within the remaining 12 words.
SEED_MASKS = [
    "111111",
    "111001101",
    "1100101101",
    "11010000111",
    "11010011001",
    "1101000100011",
]
SEED_WORDS = 6
# An item shorter than SEED_WORDS is used whole as its seed.
_WHOLE_ITEM_MASKS = {n_words: "1" * n_words for n_words in range(1, SEED_WORDS)}
# A seed with more passages than this is a hot seed. The threshold affects the number of comparisons, never the result.
PASSAGES_PER_SEED = 32

# A window containing a seed starts at most this many words before it.
_LEFT_CONTEXT_WORDS = WINDOW_WORDS - SEED_WORDS
_CONTEXT_OFFSETS = range(-_LEFT_CONTEXT_WORDS, WINDOW_WORDS)
_PASSAGE_KEY = ["seed", "item_context", "needed"]
_SEED_SCHEMA = "seed long, span long, position long, n_words long, context array<int>"


class BenchmarkIndex:
    """Index of the distinct passages around the seeds of benchmark items (``item_id``, ``text``)."""

    def __init__(
        self, benchmark: DataFrame, passages_per_seed: int = PASSAGES_PER_SEED
    ) -> None:
        items = benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        )
        seeds = _extract_seeds(
            items, [*SEED_MASKS, *_WHOLE_ITEM_MASKS.values()], _select_all_positions
        )
        seeds = seeds.where(F.col("span") >= F.least("n_words", F.lit(SEED_WORDS)))
        min_matches = F.least("n_words", F.lit(MIN_MATCHING_WORDS)).alias("needed")
        self._item_seeds = seeds.select(
            "seed", F.col("context").alias("item_context"), min_matches, "item_id"
        ).distinct()
        passage_class = F.bit_xor(F.xxhash64("item_id")).alias("passage_class")
        self._passages = materialize(
            self._item_seeds.groupBy(*_PASSAGE_KEY).agg(passage_class)
        )
        seed_flags = self._passages.groupBy("seed").agg(
            (F.count("*") > passages_per_seed).alias("is_crowded")
        )
        self._crowded = LookupTable(seed_flags.where("is_crowded"), ["seed"])
        by_seed = self._crowded.join_to(self._passages, "left_anti").withColumn(
            "key", F.col("seed")
        )
        by_word = _index_by_rare_words(
            self._crowded.join_to(self._passages, "left_semi")
        )
        self._listed = LookupTable(by_seed.unionByName(by_word).drop("seed"), ["key"])

    def members(self) -> DataFrame:
        """Map each ``passage_class`` to every ``item_id`` that contains its passages."""
        seeds_with_class = salted_join(
            self._item_seeds, self._passages, _PASSAGE_KEY, "inner"
        )
        return seeds_with_class.select("passage_class", "item_id").distinct()

    def candidates(self, documents: DataFrame) -> DataFrame:
        """Return the candidate pairs of document seeds and benchmark passages to verify."""
        short_lengths = (
            self._passages.where(F.col("needed") < SEED_WORDS)
            .select("needed")
            .distinct()
            .collect()
        )
        masks = [
            *SEED_MASKS,
            *(_WHOLE_ITEM_MASKS[n_words] for (n_words,) in short_lengths),
        ]
        texts = documents.select(*document_key(), sanitize_text().alias("text"))
        seeds = _extract_seeds(
            texts, masks, _SeedBloomFilter.of(self._passages).passing
        )
        seeds = self._crowded.join_to(
            seeds if self._listed.is_small else materialize(seeds)
        )
        join_keys = F.when(
            F.col("is_crowded"), F.transform("context", _word_key)
        ).otherwise(F.array("seed"))
        return self._listed.join_to(
            seeds.withColumn("key", F.explode(join_keys)), "inner"
        )

    def find_passages(self, documents: DataFrame) -> DataFrame:
        """Find overlaps as in ``find_overlaps``, aggregated by ``passage_class`` instead of by item."""
        matches = self.candidates(documents).withColumn("equal", _match_bitmask())
        windows = [
            F.col("equal").bitwiseAND(((1 << WINDOW_WORDS) - 1) << shift)
            for shift in range(_LEFT_CONTEXT_WORDS + 1)
        ]
        verified = [
            F.when(F.bit_count(window) >= F.col("needed"), window).otherwise(0)
            for window in windows
        ]
        # Use explode because a filter would be pushed down into the join, inlining the comparison for every window.
        matches = matches.withColumn(
            "verified", F.explode(F.array_remove(F.array(_bitwise_or_all(verified)), 0))
        )

        def highest_bit_to_word_index(bits: Column) -> Column:
            return F.col("position") - _LEFT_CONTEXT_WORDS + F.length(F.bin(bits)) - 1

        return matches.groupBy(*DOCUMENT_KEY, "passage_class").agg(
            F.min(
                highest_bit_to_word_index(
                    F.col("verified").bitwiseAND(-F.col("verified"))
                )
            ).alias("first_word"),
            F.max(highest_bit_to_word_index(F.col("verified"))).alias("last_word"),
            F.max(F.greatest(*map(F.bit_count, windows))).alias("equal_words"),
        )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    passages_per_seed: int = PASSAGES_PER_SEED,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    A pair overlaps if at least 12 of 16 consecutive words match by position; there are no false negatives. Case,
    whitespace and punctuation are ignored, and in scripts without spaces each character is a word. An item of fewer
    than 12 words must appear in full. There is no minimum length, so exclude items that are common phrases. Only
    items with no words can never match.

    Returns ``DOCUMENT_KEY``, ``item_id``, the zero-based ``first_word`` and ``last_word`` of the document that are
    part of an overlap, and the maximum ``equal_words`` in any window. Rows with the same id and text count once.
    """
    index = BenchmarkIndex(benchmark, passages_per_seed)
    item_matches = LookupTable(index.members(), ["passage_class"]).join_to(
        materialize(index.find_passages(documents)), "inner"
    )
    aggregations = {"first_word": F.min, "last_word": F.max, "equal_words": F.max}
    return item_matches.groupBy(*DOCUMENT_KEY, "item_id").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``overlaps`` from ``find_overlaps`` for each input row.

    Null or empty texts are never flagged. Long texts are scanned in full, which needs task memory of about 20 times
    the text size. Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    dropped. Empty input returns no rows, and an empty benchmark flags nothing.
    """
    overlap = F.struct("item_id", "first_word", "last_word", "equal_words")
    doc_overlaps = find_overlaps(documents, benchmark).groupBy(*DOCUMENT_KEY)
    doc_overlaps = materialize(
        doc_overlaps.agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    return salted_join(
        materialize(documents.select(*document_key())), doc_overlaps, DOCUMENT_KEY
    ).select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated = DocumentLookup(
        BenchmarkIndex(benchmark)
        .find_passages(documents)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return contaminated.join_to(wrap_with_key(documents), "left_anti").select(
        "document.*"
    )


def _word_key(word: Column, place: Column) -> Column:
    return F.xxhash64("seed", place, word)


def _index_by_rare_words(passages: DataFrame) -> DataFrame:
    """Index each passage by the ``key`` of enough of its words that any overlap includes at least one of them.

    An overlap matches ``needed`` words in a window, so each window can omit ``needed - 1`` words from the index. The
    words most frequent among the seed's passages are omitted first, with ties going to those nearest the seed.
    """
    word, position = F.col("word"), F.col("place")
    words = passages.select(
        "*", F.posexplode("item_context").alias("place", "word")
    ).where(word != 0)
    words = words.withColumn("key", _word_key(word, position))
    word_counts = salted_join(
        words, words.groupBy("key").count(), ["key"], "inner"
    ).repartition(*_PASSAGE_KEY)
    starts = F.sequence(
        F.greatest(position - (WINDOW_WORDS - 1), F.lit(0)),
        F.least(position, F.lit(_LEFT_CONTEXT_WORDS)),
    )
    distance = F.abs(position - (_LEFT_CONTEXT_WORDS + SEED_WORDS // 2))
    frequency_window = Window.partitionBy(*_PASSAGE_KEY, "start").orderBy(
        F.desc("count"), distance, position
    )
    ranked = word_counts.withColumn("start", F.explode(starts)).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return (
        ranked.where(F.col("rank") >= F.col("needed"))
        .select(*passages.columns, "key")
        .distinct()
    )


def _bitwise_or_all(values: Iterable[Column]) -> Column:
    return reduce(lambda acc, value: acc.bitwiseOR(value), values)


def _match_bitmask() -> Column:
    """Build a bitmask of the positions where the document and item contexts have the same word."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    matches = [
        (doc_context[pos] == item_context[pos]) & (doc_context[pos] != 0)
        for pos in range(len(_CONTEXT_OFFSETS))
    ]
    return _bitwise_or_all(
        F.shiftleft(bit.cast("int"), pos) for pos, bit in enumerate(matches)
    )


def _select_all_positions(hashes: np.ndarray) -> np.ndarray:
    return np.arange(len(hashes))


def _extract_seeds(
    texts: DataFrame,
    masks: Sequence[str],
    select_positions: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Explode ``text`` into the seeds chosen by ``select_positions``. In a context, 0 marks padding."""
    id_columns = [name for name in texts.columns if name != "text"]

    def extract_from_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = WordHashes.alphanumeric(block["text"]).hashes
        padded = words.padded(WINDOW_WORDS)
        for mask in masks:
            hashes = hash_shingles(
                padded.values, [pos for pos, bit in enumerate(mask) if bit == "1"]
            ) + int(mask, 2)
            positions = select_positions(hashes)
            positions = positions[
                (padded.values[positions] != 0)
                & (padded.values[positions + len(mask) - 1] != 0)
            ]
            rows = padded.rows_at(positions)
            context_hashes = padded.values.take(
                positions[:, None] + _CONTEXT_OFFSETS, mode="wrap"
            ).ravel()
            context = Ragged(
                context_hashes.astype(np.int32) | (context_hashes != 0),
                np.arange(len(positions) + 1) * len(_CONTEXT_OFFSETS),
            )
            seed_columns = {
                "seed": hashes[positions].view(np.int64),
                "span": np.full(len(positions), len(mask)),
                "position": positions - padded.starts[rows],
                "n_words": words.lengths[rows],
                "context": context.to_lists(),
            }
            yield pa.record_batch(
                {name: block[name].take(rows) for name in id_columns} | seed_columns
            )

    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_blocks(batch["text"]):
                yield from filter(len, extract_from_block(batch[rows]))

    return texts.mapInArrow(
        extract_from_partition,
        ", ".join([*(f"{name} long" for name in id_columns), _SEED_SCHEMA]),
    )


@dataclass(frozen=True)
class _SeedBloomFilter:
    """Bloom filter of benchmark seeds, used to discard almost all non-matching seeds map-side.

    The size is capped at 16 MB. A benchmark too large for that causes more false positives, which the join drops.
    """

    cells: np.ndarray

    MAX_ADDRESS_BITS = 21
    BIT_SHIFTS = (16, 22, 28, 34)

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedBloomFilter:
        address_bits = min(max(seeds.count().bit_length(), 1), cls.MAX_ADDRESS_BITS)
        one = F.lit(1).cast("long")
        bit_positions = [
            F.shiftright("seed", shift).bitwiseAND(63).cast("int")
            for shift in cls.BIT_SHIFTS
        ]
        bits = _bitwise_or_all(
            F.call_function("shiftleft", one, pos) for pos in bit_positions
        )
        address = F.shiftrightunsigned("seed", 64 - address_bits).alias("address")
        nonzero_cells = (
            seeds.groupBy(address).agg(F.bit_or(bits).alias("bits")).toArrow()
        )
        cells = np.zeros(1 << address_bits, np.uint64)
        cells[nonzero_cells["address"].to_numpy()] = (
            nonzero_cells["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be benchmark seeds."""
        address_bits = len(self.cells).bit_length() - 1
        cells = self.cells[(hashes >> (64 - address_bits)).view(np.int64)]

        def is_bit_set(indices: np.ndarray | slice, shift: int) -> np.ndarray:
            return (cells[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)

        first_shift, *remaining_shifts = self.BIT_SHIFTS
        candidates = np.flatnonzero(is_bit_set(slice(None), first_shift))
        for shift in remaining_shifts:
            candidates = candidates[is_bit_set(candidates, shift)]
        return candidates
