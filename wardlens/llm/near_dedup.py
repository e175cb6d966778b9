"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

1. Hash all shingles with a single hash function and take each document's k smallest values as its sketch.
   Documents with identical shingle sets are collapsed into one node.
2. Find overlapping sketches with an inverted index and prefix filtering. Each sketch is indexed only by its rarest
   values, just enough of them to find every sketch that can pass the next step, so common boilerplate
   produces no posting list.
3. Within a posting list, estimate similarity from the k smallest values in the union of two sketches. Documents
   connected by sufficiently high estimates form a candidate group.
4. Within a candidate group, verify the exact Jaccard similarity of the full sets. Only these texts are shuffled.

A posting list or candidate group can be oversized when many documents are similar without being duplicates, such
as pages built from one template. It is first split by multi-value signatures (see ``crowds``), which preserves all
links. That step's similarity check then runs on the subgroups, using hashes instead of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm import crowds, linking
from wardlens.llm.documents import (
    DOCUMENT_KEY,
    DocumentLookup,
    document_key,
    drop_duplicate_documents,
)
from wardlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wardlens.llm.tasks import map_texts, to_struct_array, sanitize_text
from wardlens.llm.words import WordHashes
from wardlens.operators.graph import connected_components
from wardlens.operators.joins import force_sort_merge_join, salted_join
from wardlens.sources.scratch import materialize, materialize_and_clean_up


@dataclass(frozen=True)
class Similarity:
    """Rule linking texts with at least ``min_percent`` Jaccard similarity over shingles of ``shingle_words`` words.

    The false negative rate is at most ``miss_probability`` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        if self.max_mismatches() >= self.sketch_size:
            raise ValueError(
                "The sketch is too small for this similarity and miss probability"
            )

    def max_mismatches(self) -> int:
        """Return the number of unshared values allowed in a linked pair's union sketch, as a binomial quantile."""
        size = self.sketch_size
        mismatch_prob = 1 - self.min_percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                math.comb(size, count)
                * mismatch_prob**count
                * (1 - mismatch_prob) ** (size - count)
            )
            if tail_prob > self.miss_probability:
                return count
        return 0

    def sets(self, texts: pa.Array) -> Ragged:
        shingles = WordHashes.between_whitespace(texts).shingles(self.shingle_words)
        return Ragged(shingles.values.view(np.int64), shingles.offsets).as_sets()

    def linked(
        self, sets: Ragged, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        sizes = sets.lengths
        return candidates[
            100 * overlaps
            >= self.min_percent * (sizes[probe] + sizes[candidates] - overlaps)
        ]


@dataclass(frozen=True)
class _UnionSketchFilter:
    """Filter that keeps pairs whose sketch estimate shows they could meet the similarity threshold."""

    sketch_size: int
    max_mismatches: int
    min_percent: int

    def sets(self, sketches: pa.Array) -> Ragged:
        return Ragged.of_lists(sketches)

    def linked(
        self, sets: Ragged, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        sizes = sets.lengths
        min_overlap = self.sketch_size - self.max_mismatches
        union_sizes = sizes[probe] + sizes[candidates] - overlaps
        # A union smaller than the sketch size contains both full sets, so the estimate is exact.
        verified = candidates[
            (union_sizes < self.sketch_size)
            & (100 * overlaps >= self.min_percent * union_sizes)
        ]
        sampled = candidates[
            (union_sizes >= self.sketch_size) & (overlaps >= min_overlap)
        ]
        if not len(sampled):
            return verified
        return np.append(
            verified,
            sampled[self._shared_in_union_sketch(sets, probe, sampled) >= min_overlap],
        )

    def _shared_in_union_sketch(
        self, sets: Ragged, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        probe_values = sets[probe]
        sizes = sets.lengths[candidates]
        candidate_values = sets.values[concat_ranges(sets.starts[candidates], sizes)]
        offsets = lengths_to_offsets(sizes)
        rank_in_probe = np.searchsorted(probe_values, candidate_values)
        is_shared = probe_values.take(rank_in_probe, mode="clip") == candidate_values
        unshared_before = lengths_to_offsets(~is_shared)
        rank_in_union = (
            rank_in_probe
            + unshared_before[:-1]
            - np.repeat(unshared_before[offsets[:-1]], sizes)
        )
        return Ragged(is_shared & (rank_in_union < self.sketch_size), offsets).sums()


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hashes. A text
    shorter than one shingle is treated as a single shingle. Null texts and texts without words never match.
    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``.

    Each row is matched on its own text. Null ids sort last, and ties between texts with the same id are broken by
    the smaller ``text_key``. Duplicate rows get the same result. Other columns are dropped. Long texts are not
    truncated, and a task needs about 15 times a text's size in memory. Empty input produces an empty result.
    """
    return materialize_and_clean_up(
        documents.sparkSession, lambda: _find_duplicate_groups(documents, similarity)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, for each component found by ``find_near_duplicates``."""
    return drop_duplicate_documents(
        documents, find_near_duplicates(documents, similarity)
    )


def _find_duplicate_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    doc_sketches = materialize(_compute_sketches(documents, similarity))
    nodes = materialize(_deduplicate_shingle_sets(doc_sketches))
    indexed_nodes = materialize(_with_rarest_values(nodes, similarity))

    postings = indexed_nodes.select(
        F.explode("rarest").alias("group"),
        "node",
        F.col("retained").alias("items"),
        "centrality",
    )
    estimate = _UnionSketchFilter(
        similarity.sketch_size, similarity.max_mismatches(), similarity.min_percent
    )
    sketches = nodes.select("node", F.col("sketch").alias("payload"))
    candidate_links = linking.find_spanning_links(
        postings,
        sketches,
        estimate,
        partial(_estimate_large_groups, estimate, sketches),
    )

    node_metadata = indexed_nodes.select(
        "node", "first.*", F.col("n_shingles").alias("items"), "centrality"
    )
    candidates = materialize(
        _assign_groups(candidate_links).join(
            force_sort_merge_join(node_metadata), "node"
        )
    )
    candidate_lookup = DocumentLookup(candidates.select(*DOCUMENT_KEY, "node"))
    texts = candidate_lookup.join_to(
        documents.select(*document_key(), sanitize_text().alias("payload")), "inner"
    )
    texts = texts.select("node", "payload").dropDuplicates(["node"])
    verified_links = linking.find_spanning_links(
        candidates, texts, similarity, partial(_verify_large_groups, similarity)
    )

    return _select_representatives(doc_sketches, nodes, _assign_groups(verified_links))


def _compute_sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        bottom_k = sets.heads(similarity.sketch_size).to_lists()
        return to_struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(digests, pa.binary()),
            sketch=bottom_k,
        )

    result = map_texts(
        sketch_batch, "n_shingles long, digest binary, sketch array<long>", "text"
    )
    return documents.select(*document_key(), result.alias("result")).select(
        *DOCUMENT_KEY, "result.*"
    )


def _deduplicate_shingle_sets(doc_sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its ``first`` document.

    Node ids are stable only after the result is materialized.
    """
    by_shingle_set = doc_sketches.where(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    return by_shingle_set.agg(
        F.min(
            F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
        ).alias("first"),
        F.count("*").alias("copies"),
        F.any_value("sketch").alias("sketch"),
    ).withColumn("node", F.monotonically_increasing_id())


def _find_shared_values(postings: DataFrame) -> DataFrame:
    """Collect each node's values that also occur in other nodes into ``shared``, as (count, value), rarest first."""
    shared_counts = postings.groupBy("value").count().where(F.col("count") > 1)
    by_node = salted_join(postings, shared_counts, ["value"], "inner").groupBy("node")
    return by_node.agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared")
    )


def _with_rarest_values(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Apply prefix filtering and return the nodes that could match, each with the ``rarest`` values to index it by.

    If two sketches each have at most m values missing from the other, their rarest shared value is among
    the m + 1 rarest of both. Values unique to one sketch count as the rarest but do not need to be indexed.
    """
    shared_values = _find_shared_values(
        nodes.select("node", F.explode("sketch").alias("value"))
    )
    sketch_length = F.least("n_shingles", F.lit(similarity.sketch_size))
    max_unshared_shingles = F.floor(
        F.col("n_shingles") * (100 - similarity.min_percent) / similarity.min_percent
    )
    max_mismatches = F.least(max_unshared_shingles, F.lit(similarity.max_mismatches()))
    prefix_length = (max_mismatches + 1 - (sketch_length - F.size("shared"))).cast(
        "int"
    )
    log_frequency_sum = F.aggregate(
        "shared.count", F.lit(0.0), lambda total, count: total + F.log(count)
    )
    return (
        shared_values.join(
            force_sort_merge_join(nodes.select("node", "first", "n_shingles")), "node"
        )
        .where(prefix_length > 0)
        .select(
            "node",
            "first",
            "n_shingles",
            sketch_length.alias("retained"),
            (log_frequency_sum / sketch_length).alias("centrality"),
            F.slice("shared.value", 1, prefix_length).alias("rarest"),
        )
    )


def _estimate_large_groups(
    estimate: _UnionSketchFilter, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Split oversized posting lists by the values matching sketches must share, and apply ``estimate`` to each subgroup.

    Members that cannot be separated by their sketches are linked, deferring to exact verification on the full sets.
    """
    scale = 100 + estimate.min_percent
    exact_bound = 2 * estimate.min_percent * F.size("payload")
    sampled_bound = estimate.sketch_size - estimate.max_mismatches
    members = members.withColumn(
        "need", F.least(exact_bound, F.lit(scale * sampled_bound)).cast("long")
    )
    split = crowds.split_large_groups(
        members.withColumnRenamed("payload", "values"), scale
    )
    subgroups = split.parts.join(force_sort_merge_join(sketches), "node").withColumn(
        "items", F.size("payload")
    )
    subgroups = materialize(
        subgroups.select("group", "node", "is_open", "payload", "items")
    )
    roots = split.indivisible.groupBy("group").agg(F.min("node").alias("root"))
    indivisible_links = salted_join(
        split.indivisible.select("group", "node"), roots, ["group"], "inner"
    ).drop("group")
    return split.links.unionByName(indivisible_links).unionByName(
        linking.find_open_member_links(subgroups, estimate)
    )


def _verify_large_groups(similarity: Similarity, members: DataFrame) -> DataFrame:
    """Split oversized candidate groups by the shingles matching texts must share, and check the exact overlap."""
    scale = 100 + similarity.min_percent
    shingles = map_texts(
        lambda texts: similarity.sets(texts).to_lists(), "array<long>", "payload"
    )
    scaled_min_overlap = 2 * similarity.min_percent * F.size("values").cast("long")
    split = crowds.split_large_groups(
        members.withColumn("values", shingles).withColumn("need", scaled_min_overlap),
        scale,
    )
    subgroups = split.parts.unionByName(split.indivisible).withColumn(
        "items", F.size("values")
    )
    subgroups = subgroups.withColumn("payload", F.struct("values", "need"))
    return split.links.unionByName(
        linking.find_open_member_links(subgroups, crowds.MinOverlapRule(scale))
    )


def _assign_groups(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its connected component id as ``group``."""
    components = connected_components(links, "node", "root")
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return components.unionByName(roots).withColumnRenamed("component", "group")


def _select_representatives(
    doc_sketches: DataFrame, nodes: DataFrame, groups: DataFrame
) -> DataFrame:
    linked_nodes = materialize(
        nodes.select("node", "digest", "first").join(
            force_sort_merge_join(groups), "node"
        )
    )
    first_per_group = linked_nodes.groupBy("group").agg(F.min("first").alias("first"))
    candidates = salted_join(
        linked_nodes.select("group", "digest"), first_per_group, ["group"], "inner"
    ).drop("group")
    candidates = candidates.unionByName(
        nodes.where(F.col("copies") > 1).select("digest", "first")
    )
    representatives = candidates.groupBy("digest").agg(F.min("first").alias("winner"))

    is_singleton = F.col("winner").isNull()
    is_representative = F.col("winner.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("winner.text_key") == F.col("text_key")
    )
    return salted_join(doc_sketches.drop("sketch"), representatives, ["digest"]).select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.coalesce("winner.doc_id", "doc_id").alias("component_id"),
        (is_singleton | is_representative).alias("kept"),
    )
