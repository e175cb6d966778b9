"""Build a trie of conversation prefixes to measure the savings from caching or packing shared turns.

Conversations are sorted by their turn digests, so those sharing a prefix are contiguous. Each is annotated with the
length of its longest common prefix (LCP) with its predecessor. The members of a prefix of d turns then form an
interval that extends left and right while the LCP is at least d (Abouelhoda et al., 2004). The bounds of each
candidate prefix are found independently, by binary search in a sparse table of range minima, and every subtree
statistic is a sum or a minimum over that interval. No stack or level-by-level traversal is needed.

The sparse table has two tiers. Each task holds the table for one block of conversations. An interval that crosses a
block boundary is traced through the table of per-block minima to its origin block, which is used as the key for
aggregating its partial nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wardlens.llm.sparse_table import SparseTable
from wardlens.llm.tasks import sanitize_text
from wardlens.operators.joins import LookupTable, force_sort_merge_join, salted_join
from wardlens.operators.ordered import OrderedGroups, number_rows, running_sum
from wardlens.operators.skew import repartition_for_fanout
from wardlens.sources.scratch import materialize

# Minimum conversations per block. The block size is the larger of this and the square root of the conversation
# count, so both a single block and the table of per-block minima grow as O(sqrt(n)).
MIN_BLOCK = 1024
CANDIDATES_PER_SEARCH = 1 << 17
# Maximum number of a conversation's turns collected into a single row.
TURNS_PER_KEY = 1024

NODE_KEYS = ["conv_id", "depth"]

_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "shared_bytes"]
_PARTIAL_NODE_COLUMNS = [
    *NODE_KEYS,
    "first_position",
    "origin",
    "parent_conv_id",
    "parent_origin",
    *_SUM_COLUMNS,
]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, keyed by ``NODE_KEYS``: its minimum member ID and ``depth``.

    ``nodes`` contains ``parent_conv_id`` (null for the root), the counts of members (``n_convs``), children and
    subtree leaves, and ``saved_bytes``: the text bytes saved by deduplicating shared turns in the subtree. A node's
    members are the ``n_convs`` rows of ``members`` starting where ``position`` equals ``first_position``. ``ends``
    lists the conversations that end at a node in ``ending``, ascending within and across its rows ordered by ``part``.
    """

    nodes: DataFrame
    members: DataFrame
    ends: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text`` from the trie's input (null for the root)."""
        distinct_turns = (
            _normalize_turns(turns)
            .select(_turn_digest(), "role", "text")
            .dropDuplicates(["digest"])
        )
        return salted_join(self.nodes, distinct_turns, ["digest"])

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, an incrementally computed hash of the comma-joined IDs in ``ends``."""
        sorted_parts = self.ends.repartition(*NODE_KEYS).sortWithinPartitions(
            *NODE_KEYS, "part"
        )
        digests = sorted_parts.mapInArrow(
            _compute_terminal_digests, "conv_id long, depth long, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(
            force_sort_merge_join(digests), NODE_KEYS, "left"
        ).fillna(empty_digest, "ends_sha256")


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of a stored table with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``conversations`` may supply additional ``conv_id`` values with no turns, which become members of the root. Turns
    are ordered by number, nulls first, with ties broken by role and text. Duplicate rows count as separate turns. A
    null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Extra columns are ignored, and
    there is no root if there are no conversations. Turns are compared by 128 bits of their SHA-256, so texts may have
    any length and are shuffled only to break ties. A conversation may have any number of turns.
    """
    steps = materialize(_build_path_steps(turns, conversations))
    members = materialize(_with_common_prefixes(steps, _positions(steps)))
    partial_nodes = materialize(_build_partial_nodes(members))

    is_single_block = F.col("origin").isNull()
    cross_block_nodes = partial_nodes.where(~is_single_block).groupBy("origin", "depth")
    min_aggs = (
        F.min(name).alias(name)
        for name in ("conv_id", "first_position", "parent_conv_id", "parent_origin")
    )
    cross_block_nodes = materialize(
        cross_block_nodes.agg(
            *min_aggs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
    )
    node_id_lookup = LookupTable(
        cross_block_nodes.select("origin", "depth", F.col("conv_id").alias("name")),
        ["origin", "depth"],
    )

    nodes = (
        partial_nodes.where(is_single_block)
        .select(_PARTIAL_NODE_COLUMNS)
        .unionByName(cross_block_nodes)
    )
    keyed_by_parent = nodes.withColumns(
        {"origin": F.col("parent_origin"), "depth": F.col("depth") - 1}
    )
    nodes = (
        node_id_lookup.join_to(keyed_by_parent)
        .withColumn("depth", F.col("depth") + 1)
        .join(force_sort_merge_join(steps), NODE_KEYS)
    )
    # Each member after the first shares its LCP with its predecessor. Exclude the bytes saved by the node's ancestors.
    saved_bytes = F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("bytes_before")
    nodes = nodes.select(
        *NODE_KEYS,
        F.coalesce("name", "parent_conv_id").alias("parent_conv_id"),
        *("n_convs", "n_children", "n_leaves"),
        saved_bytes.alias("saved_bytes"),
        *("first_position", "digest"),
    )
    ends = node_id_lookup.join_to(partial_nodes.where(F.size("ending") > 0)).select(
        F.coalesce("name", "conv_id").alias("conv_id"),
        "depth",
        F.col("first_position").alias("part"),
        "ending",
    )
    return PrefixTrie(nodes, members.select("position", "conv_id", "n_turns"), ends)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    columns = (
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    return turns.select(*columns).where(F.col("conv_id").isNotNull())


def _turn_digest() -> Column:
    serialized = F.concat_ws(":", F.octet_length("role"), "role", "text")
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32)).alias("digest")


def _build_path_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's ``depth``, ``digest`` and cumulative text bytes, plus a depth-0 root step per conversation."""
    turns = _normalize_turns(turns)
    tie_lookup = LookupTable(
        turns.groupBy("conv_id", "turn").count().where(F.col("count") > 1),
        ["conv_id", "turn"],
    )
    hashed = tie_lookup.join_to(turns).select(
        "conv_id",
        "turn",
        F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias("tie"),
        F.monotonically_increasing_id().alias("row"),
        _turn_digest(),
        F.octet_length("text").alias("n_bytes"),
    )
    ordered = OrderedGroups.split(
        materialize(hashed), ["conv_id"], ["turn", "tie", "row"]
    )
    steps = ordered.scan(
        depth=running_sum(F.lit(1)), bytes_through=running_sum("n_bytes")
    ).rows
    steps = steps.withColumn("bytes_before", F.col("bytes_through") - F.col("n_bytes"))

    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.unionByName(
            conversations.select(F.col("conv_id").cast("long")).dropna()
        )
    root_columns = {
        "digest": F.lit(b""),
        **dict.fromkeys(["depth", "bytes_before", "bytes_through"], F.lit(0)),
    }
    return steps.select("conv_id", *root_columns).unionByName(
        conv_ids.distinct().withColumns(root_columns)
    )


def _positions(steps: DataFrame) -> DataFrame:
    """Assign each conversation a zero-based ``position``, ordered by turn digests and then by ID.

    While any conversation is too long for a single sort key, all are split into chunks, and the chunk ranks become
    the symbols for the next iteration.
    """
    symbols = steps.select(
        "conv_id", F.col("depth").alias("place"), F.col("digest").alias("letter")
    )
    max_index = steps.agg(F.max("depth")).first()[0] or 0
    while True:
        keys = symbols.groupBy(
            "conv_id", F.floor(F.col("place") / TURNS_PER_KEY).alias("piece")
        )
        keys = materialize(
            keys.agg(
                F.sort_array(F.collect_list(F.struct("place", "letter")))[
                    "letter"
                ].alias("key")
            )
        )
        max_index //= TURNS_PER_KEY
        if not max_index:
            numbered = number_rows(keys, "number", ["key", "conv_id"])
            return numbered.select("conv_id", (F.col("number") - 1).alias("position"))
        ranks = number_rows(keys.select("key").distinct(), "letter", ["key"])
        symbols = salted_join(keys, ranks, ["key"], "inner").select(
            "conv_id", F.col("piece").alias("place"), "letter"
        )


def _with_common_prefixes(steps: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each conversation's ``n_turns`` and its LCP with its predecessor, in turns and in bytes.

    The first conversation has an ``lcp`` of -1.
    """
    positioned_steps = materialize(salted_join(steps, positions, ["conv_id"], "inner"))
    previous_steps = positioned_steps.select(
        (F.col("position") + 1).alias("position"),
        "depth",
        F.col("digest").alias("digest_before"),
    )
    is_mismatch = ~F.col("digest").eqNullSafe(F.col("digest_before"))
    return (
        positioned_steps.join(
            force_sort_merge_join(previous_steps), ["position", "depth"], "left"
        )
        .groupBy("position", "conv_id")
        .agg(
            F.max("depth").alias("n_turns"),
            F.coalesce(
                F.min(F.when(is_mismatch, F.col("depth") - 1)), F.max("depth")
            ).alias("lcp"),
            F.coalesce(
                F.min(F.when(is_mismatch, F.col("bytes_before"))),
                F.max("bytes_through"),
            ).alias("lcp_bytes"),
        )
    )


def _build_partial_nodes(members: DataFrame) -> DataFrame:
    """Compute per-block partial aggregates for each node. A cross-block node has its first block as ``origin``."""
    block_size = max(MIN_BLOCK, math.isqrt(members.count()))
    search_size = CANDIDATES_PER_SEARCH
    members = members.withColumn("block", F.floor(F.col("position") / block_size))
    is_block_start = F.col("position") % block_size == 0
    block_stats = members.groupBy("block").agg(
        F.min("lcp").alias("lowest"), F.min_by("lcp", "position").alias("first")
    )
    block_stats = block_stats.toArrow().sort_by("block")
    min_lcps = block_stats["lowest"].to_numpy()
    first_lcps = np.append(block_stats["first"].to_numpy(), -1)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_minima = SparseTable(min_lcps)
        for batch in batches:
            for block_id, rows, start in zip(
                batch["block"].to_pylist(), batch["members"], batch["start"].to_pylist()
            ):
                yield _Block(
                    block_id, rows.values, first_lcps[block_id + 1], block_minima
                ).pieces(start, start + search_size)

    blocks = members.groupBy("block").agg(
        F.sort_array(
            F.collect_list(
                F.struct("position", "conv_id", "n_turns", "lcp", "lcp_bytes")
            )
        ).alias("members"),
        F.sum(
            F.col("n_turns") - F.when(is_block_start, -1).otherwise(F.col("lcp"))
        ).alias("candidates"),
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("candidates") - 1, F.lit(search_size))
    )
    searches = repartition_for_fanout(
        blocks.select("block", "members", starts.alias("start")), "block", "start"
    )
    return searches.mapInArrow(
        search_blocks,
        ", ".join(
            [*(f"{name} long" for name in _PARTIAL_NODE_COLUMNS), "ending array<long>"]
        ),
    )


class _Block:
    """A block of consecutive conversations in sort order.

    Its candidates are the prefixes that each conversation does not share with its predecessor in the block.
    """

    def __init__(
        self,
        block_id: int,
        members: pa.StructArray,
        next_lcp: int,
        block_minima: SparseTable,
    ) -> None:
        self._number = block_id
        self._next_lcp = next_lcp
        self._all_blocks = block_minima
        self._positions, self._ids, self._turns, self._lcps, self._lcp_bytes = map(
            np.asarray, members.flatten()
        )
        self._lcp_table, self._id_table = SparseTable(self._lcps), SparseTable(
            self._ids
        )

    def pieces(self, start_candidate: int, stop_candidate: int) -> pa.RecordBatch:
        """Compute the ``_PARTIAL_NODE_COLUMNS`` and the ``ending`` members for a range of candidates."""
        n_turns, lcps = self._turns, self._lcps
        min_depths = np.append(0, lcps[1:] + 1)
        offsets = lengths_to_offsets(n_turns - min_depths + 1)
        candidates = np.arange(start_candidate, min(stop_candidate, offsets[-1]))
        rows = np.searchsorted(offsets, candidates, side="right") - 1
        depths = min_depths[rows] + candidates - offsets[rows]

        starts, lcp_starts, stops, origins = self._intervals(rows, depths)
        parent_starts, _, parent_stops, parent_origins = self._intervals(
            rows, np.maximum(depths - 1, 0)
        )
        cum_leaves = lengths_to_offsets(np.append(lcps[1:], self._next_lcp) < n_turns)
        cum_shared_bytes = lengths_to_offsets(self._lcp_bytes)
        # A member starts a new child of the node at which it diverges from its predecessor.
        branch_keys = np.sort((lcps * len(lcps) + np.arange(len(lcps)))[n_turns > lcps])
        n_branches = np.diff(
            np.searchsorted(branch_keys, depths * len(lcps) + [lcp_starts, stops]),
            axis=0,
        )[0]
        n_terminal = (
            np.minimum(SparseTable(-n_turns).extend_right(starts, -depths), stops)
            - starts
        )
        return pa.record_batch(
            {
                "conv_id": self._id_table.minimum(starts, stops),
                "depth": depths,
                "first_position": self._positions[starts],
                "origin": origins,
                "parent_conv_id": pa.array(
                    self._id_table.minimum(parent_starts, parent_stops),
                    mask=depths == 0,
                ),
                "parent_origin": parent_origins,
                "n_convs": stops - starts,
                "n_children": n_branches
                + ((starts < lcp_starts) & (n_turns[starts] > depths)),
                "n_leaves": cum_leaves[stops] - cum_leaves[starts],
                "shared_bytes": cum_shared_bytes[stops] - cum_shared_bytes[lcp_starts],
                "ending": Ragged(
                    self._ids[concat_ranges(starts, n_terminal)],
                    lengths_to_offsets(n_terminal),
                ).to_lists(),
            }
        )

    def _intervals(
        self, rows: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Find each prefix's LCP interval within this block.

        Return its first member, its first member whose predecessor is also a member, its exclusive end, and its
        origin block.
        """
        lcp_starts = self._lcp_table.extend_left(rows + 1, depths)
        stops = self._lcp_table.extend_right(rows + 1, depths)
        starts_before_block = lcp_starts == 0
        ends_after_block = (stops == len(self._lcps)) & (self._next_lcp >= depths)
        origins = np.full(len(rows), self._number)
        origins[starts_before_block] = (
            self._all_blocks.extend_left(
                origins[starts_before_block], depths[starts_before_block]
            )
            - 1
        )
        return (
            np.maximum(lcp_starts - 1, 0),
            lcp_starts,
            stops,
            pa.array(origins, mask=~(starts_before_block | ends_after_block)),
        )


def _compute_terminal_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_parts() -> Iterator[tuple[int, int, str]]:
        for batch in batches:
            joined_ids = pc.binary_join(
                batch["ending"].cast(pa.list_(pa.string())), ","
            )
            yield from zip(
                batch["conv_id"].to_pylist(),
                batch["depth"].to_pylist(),
                joined_ids.to_pylist(),
            )

    def iter_digests() -> Iterator[dict]:
        for (conv_id, depth), node_parts in groupby(
            iter_parts(), lambda part: part[:2]
        ):
            digest = hashlib.sha256()
            for index, (_, _, ids) in enumerate(node_parts):
                digest.update((f",{ids}" if index else ids).encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    rows = iter_digests()
    while chunk := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)
