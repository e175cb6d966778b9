"""Detect licence texts and notices anywhere in a document using MinHash LSH over sliding windows.

A notice is a small part of its document, so whole-document similarity is low. Templates are therefore grouped
by length into scales, and each scale scans windows twice as long as its templates, with 50% overlap. Every
notice is then fully contained in some window, which gives a lower bound on their Jaccard similarity. Each scale
uses that bound to choose enough bands to meet the target false negative rate. A window that shares a band with a
template is verified by counting aligned shingles and checking for the template's required phrases.

Licences quote and reference one another, so overlapping matches are resolved by keeping only the best one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    common_templates,
)
from wardlens.llm.ragged import Ragged, concat_ranges
from wardlens.llm.tasks import map_texts
from wardlens.llm.words import WordHashes, mix64

SHINGLE_WORDS = 3
# Each band packs two 32-bit MinHash values into one 64-bit key.
ROWS_PER_BAND = 2

# "All rights reserved" is ignored as a copyright line if a licence of at least this many words follows within as many.
GRANT_WORDS = 30

_BUCKET_BITS = 20
_SHINGLE_BATCH_SIZE = 256
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "first_word": pa.int64(),
            "last_word": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class _Match:
    license: str
    shared: int
    missing: int
    first_word: int
    last_word: int

    @property
    def n_words(self) -> int:
        return self.last_word - self.first_word + 1


class _ShingledTemplate:
    """A template's sorted distinct shingles, with the position of each one's first occurrence in ``places``."""

    def __init__(self, template: Template, min_containment: float) -> None:
        words = WordHashes.alphanumeric(
            pa.array([template.wording, *template.deciding])
        )
        if words.hashes.lengths.min() < SHINGLE_WORDS:
            raise ValueError(
                f"A wording of {template.license} has fewer than {SHINGLE_WORDS} words"
            )
        shingles = words.shingles(SHINGLE_WORDS)
        self.license = template.license
        self.length = len(shingles[0])
        self.shingles, self.places = np.unique(shingles[0], return_index=True)
        self.deciding = shingles.values[self.length :]
        self.needed = math.ceil(round(min_containment * len(self.shingles), 9))

    def verify(self, window: np.ndarray, word_offset: int) -> Iterator[_Match]:
        """Yield every match of this template in a window that starts at ``word_offset`` in its text."""
        shingle_ids = np.searchsorted(self.shingles, window)
        hits = np.flatnonzero(self.shingles.take(shingle_ids, mode="clip") == window)
        while np.count_nonzero(np.bincount(shingle_ids[hits])) >= max(self.needed, 1):
            aligned_hits = self._lined_up(hits, hits - self.places[shingle_ids[hits]])
            n_shared = np.count_nonzero(np.bincount(shingle_ids[aligned_hits]))
            if n_shared < self.needed:
                return
            first, last = _find_densest_span(aligned_hits)
            if np.isin(self.deciding, window[aligned_hits]).all():
                span = word_offset + first, word_offset + last + SHINGLE_WORDS - 1
                yield _Match(
                    self.license, n_shared, len(self.shingles) - n_shared, *span
                )
            hits = hits[(hits < first) | (hits > last)]

    def _lined_up(self, hits: np.ndarray, start_offsets: np.ndarray) -> np.ndarray:
        """Return the hits of the best-supported alignment.

        Inserted or deleted words may shift the start offset by up to a quarter of the template length.
        """
        start_offsets = np.sort(start_offsets)
        ends = np.searchsorted(
            start_offsets, start_offsets + self.length // 4, side="right"
        )
        best = np.argmax(ends - np.arange(len(start_offsets)))
        return hits[
            (hits >= start_offsets[best])
            & (hits < start_offsets[ends[best] - 1] + self.length)
        ]


def _find_densest_span(hits: np.ndarray) -> tuple[int, int]:
    """Return the first and last position of the span that maximises hits minus misses."""
    prefix_scores = 2 * np.arange(len(hits)) - hits
    last = np.argmax(prefix_scores - np.minimum.accumulate(prefix_scores))
    return int(hits[np.argmin(prefix_scores[: last + 1])]), int(hits[last])


class BandIndex:
    """LSH band index over templates that are at most ``stride`` shingles long."""

    def __init__(
        self,
        stride: int,
        templates: Sequence[_ShingledTemplate],
        miss_probability: float,
    ) -> None:
        self.stride, self.templates = stride, templates
        self.min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.bands = math.ceil(
            math.log(miss_probability)
            / math.log1p(-(self.min_similarity**ROWS_PER_BAND))
        )
        self._least_needed = min(t.needed for t in templates)
        self._multipliers = (
            mix64(np.arange(1, self.bands * ROWS_PER_BAND + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        keys = np.concatenate([self._band_keys(t.shingles) for t in templates])
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], (order // self.bands).astype(np.int32)

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        values = shingles.astype(np.uint32)[:, None] | 1
        batches = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        return np.min(
            [(batch * self._multipliers).min(axis=0) for batch in batches], axis=0
        ).view(np.uint64)

    def _retrieve(self, window: np.ndarray) -> list[_ShingledTemplate]:
        """Return candidate templates that share at least one band key with the window."""
        keys = np.sort(self._band_keys(window))
        starts = np.searchsorted(self._keys, keys)
        ends = np.searchsorted(self._keys, keys, side="right")
        return [
            self.templates[index]
            for index in set(
                self._owners[concat_ranges(starts, ends - starts)].tolist()
            )
        ]

    def matches(
        self, shingles: Ragged, candidates: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(row, match)`` for each verified match.

        ``candidates`` must include every position whose shingle occurs in a template; false positives are allowed.
        Windows with too few candidates to pass verification are skipped without computing a signature.
        """
        text_starts = shingles.starts[shingles.rows_at(candidates)]
        stride_starts = candidates - (candidates - text_starts) % self.stride
        starts = np.union1d(
            stride_starts, np.maximum(stride_starts - self.stride, text_starts)
        )
        rows = shingles.rows_at(starts)
        stops = np.minimum(starts + 2 * self.stride, shingles.offsets[rows + 1])
        has_min_hits = (
            np.searchsorted(candidates, stops) - np.searchsorted(candidates, starts)
            >= self._least_needed
        )
        for row, start, stop in np.column_stack([rows, starts, stops])[
            has_min_hits
        ].tolist():
            window = shingles.values[start:stop]
            for template in self._retrieve(window):
                yield from (
                    (row, match)
                    for match in template.verify(
                        window, start - int(shingles.starts[row])
                    )
                )


class LicenseScanner:
    """Finds passages with at least ``min_containment`` of a template's shingles and all of its required phrases.

    The false negative rate is at most ``miss_probability``. Matching ignores case, whitespace and punctuation.
    Template texts and phrases need at least three words. The scanner is serialised to every task and takes 5 MB with
    the default templates.
    """

    def __init__(
        self,
        templates: Iterable[Template | tuple[str, str]] | None = None,
        min_containment: float = 0.8,
        miss_probability: float = 1e-6,
    ) -> None:
        by_stride = defaultdict(list)
        for template in common_templates() if templates is None else templates:
            shingled = _ShingledTemplate(Template(*template), min_containment)
            by_stride[1 << (shingled.length - 1).bit_length()].append(shingled)
        self.scales = [
            BandIndex(stride, group, miss_probability)
            for stride, group in sorted(by_stride.items())
        ]
        # Prefilter: each hash bucket stores a bitmask of the scales that have a shingle in it.
        self._scales_at = np.zeros(
            1 << _BUCKET_BITS, np.min_scalar_type(1 << len(self.scales))
        )
        for bit, scale in enumerate(self.scales):
            self._scales_at[
                _bucket_indices(np.concatenate([t.shingles for t in scale.templates]))
            ] |= (1 << bit)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence notices found in each text. Texts must not be null."""
        shingles = WordHashes.alphanumeric(texts).shingles(SHINGLE_WORDS)
        scale_bits = self._scales_at[_bucket_indices(shingles.values)]
        candidates = np.flatnonzero(scale_bits)
        matches = [set() for _ in range(len(texts))]
        for bit, scale in enumerate(self.scales):
            for row, match in scale.matches(
                shingles, candidates[scale_bits[candidates] >> bit & 1 == 1]
            ):
                matches[row].add(match)
        return pa.array(
            [
                (
                    _build_notices(_resolve_overlapping_matches(row_matches))
                    if row_matches
                    else []
                )
                for row_matches in matches
            ],
            _NOTICES_TYPE,
        )


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Add each row's ``notices``, ordered by position, and their distinct ``licenses``, sorted by name.

    A notice has the ``license``, the template's ``containment``, and zero-based ``first_word`` and ``last_word``
    positions. A licence that is only mentioned inside the text of another is not reported. Ties between templates
    matching the same span are broken by licence name.

    Both arrays are empty for a null or empty text. Long texts are scanned in full, using about twenty times their size
    in task memory. Rows are scanned independently, including duplicates and rows with nulls in other columns, and
    there is no shuffle. Existing ``notices`` and ``licenses`` columns are overwritten. Empty input gives an empty
    result.
    """
    scanner = scanner or LicenseScanner()
    scanned_df = documents.withColumn(
        "notices",
        map_texts(scanner.scan, from_arrow_type(_NOTICES_TYPE).simpleString(), "text"),
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("notices.license"))
    )


def _bucket_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - _BUCKET_BITS).view(np.int64)


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Drop matches that are mostly covered by higher-scoring ones, where the score is ``shared - missing / 2``."""
    is_covered = np.zeros(max(match.last_word for match in matches) + 1, bool)
    selected = []
    for match in sorted(
        matches, key=lambda m: (m.missing - 2 * m.shared, m.license, m.first_word)
    ):
        span_mask = is_covered[match.first_word : match.last_word + 1]
        if 2 * np.count_nonzero(span_mask) <= len(span_mask):
            span_mask[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def _build_notices(matches: Sequence[_Match]) -> list[tuple[str, float, int, int]]:
    """Convert matches to notices, skipping "All rights reserved" lines in a licence's copyright header.

    A header may have several such lines, one per copyright holder.
    """
    notices, grant_start = [], math.inf
    for match in reversed(matches):
        is_copyright_header = (
            match.license == ALL_RIGHTS_RESERVED
            and grant_start - match.last_word <= GRANT_WORDS
        )
        if is_copyright_header or match.n_words >= GRANT_WORDS:
            grant_start = match.first_word
        if not is_copyright_header:
            containment = match.shared / (match.shared + match.missing)
            notices.append(
                (match.license, containment, match.first_word, match.last_word)
            )
    return notices[::-1]
