"""Find similarity-connected components within each group without enumerating all pairs.

Each task compares the sets in a bounded-size tile and returns only a spanning forest of its links. A small group
fits in one tile. A large group is hash-partitioned into blocks, and its most central member, the pivot, is
replicated to each block. Members connected to the pivot are marked as settled, which resolves a group of
near-duplicates in linear time. The remaining open (unresolved) members are then compared with every other block,
so no connection is lost. This replicates the group once per open block, so groups with many open blocks (crowds)
are passed to a caller-supplied function to be split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import runs
from wardlens.operators.joins import (
    inner_join_events,
    force_sort_merge_join,
    salted_join,
)
from wardlens.operators.skew import salt_hot_keys, repartition_for_fanout
from wardlens.sources.scratch import materialize

# Members per block. Pivot blocks are small because their members are compared pairwise. Cross-comparison blocks
# are larger because each member is shuffled once per block.
PIVOT_BLOCK = 128
CROSS_BLOCK = 512
CROWD_ABOVE_BLOCKS = 4

# Members are weighted by set size. When no text is shuffled, a small set gets a fractional weight.
_ITEMS_PER_MEMBER = 512
_MIN_WEIGHT = 0.25

_TILE_KEYS = ["group", "block", "other_block"]

# Takes the members of oversized groups, with ``group``, ``node``, ``payload`` and ``is_open``. Returns
# (``node``, ``root``) edges that preserve the connectivity of their links.
LargeGroupLinker = Callable[[DataFrame], DataFrame]


class LinkRule(Protocol):
    def sets(self, payloads: pa.Array) -> Ragged:
        """Convert each payload to a non-empty set."""

    def linked(
        self, sets: Ragged, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that link to ``probe``, given the size of each one's intersection with it."""


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    rule: LinkRule,
    link_large_groups: LargeGroupLinker,
) -> DataFrame:
    """Return (``node``, ``root``) edges with exactly the same connectivity as the links within the groups.

    ``members`` has ``group``, ``node``, ``items`` (the set size) and ``centrality``, and is read more than
    once. ``payloads`` has one ``payload`` per ``node``.
    """
    members = members.withColumn(
        "weight",
        F.least(F.ceil(F.col("items") / _ITEMS_PER_MEMBER), F.lit(PIVOT_BLOCK)),
    )
    with_pivots = inner_join_events(
        _deduplicate_groups(members), salt_hot_keys(members, ["group"]), ["group"]
    )
    first_pass = materialize(
        _link_tiles(
            _build_pivot_tiles(
                with_pivots.join(force_sort_merge_join(payloads), "node")
            ),
            rule,
        )
    )
    links = first_pass.select("node", "root")

    multi_block_members = first_pass.where("is_passed_on").withColumn(
        "is_open", ~F.col("is_settled")
    )
    unresolved_groups = _find_unresolved_groups(multi_block_members)
    is_oversized = F.col("open_blocks") > CROWD_ABOVE_BLOCKS
    if not unresolved_groups.where(is_oversized).isEmpty():
        oversized = salted_join(
            multi_block_members,
            unresolved_groups.where(is_oversized).select("group"),
            ["group"],
            "left_semi",
        )
        links = links.unionByName(
            link_large_groups(oversized.select("group", "node", "payload", "is_open"))
        )
    if not unresolved_groups.where(~is_oversized).isEmpty():
        links = links.unionByName(
            _find_cross_block_links(
                multi_block_members, unresolved_groups.where(~is_oversized), rule
            )
        )
    return links


def find_open_member_links(members: DataFrame, rule: LinkRule) -> DataFrame:
    """Return (``node``, ``root``) edges that preserve the connectivity of links involving each group's open members.

    ``members`` has ``group``, ``node``, ``is_open``, a compact ``payload`` and its ``items``, and is read repeatedly.
    """
    weight = F.greatest(
        F.least(F.col("items") / _ITEMS_PER_MEMBER, F.lit(PIVOT_BLOCK)),
        F.lit(_MIN_WEIGHT),
    )
    pivot_defaults = {
        "pivot": F.col("node"),
        "is_settled": F.lit(False),
        "centrality": F.lit(0.0),
    }
    members = members.withColumns({"weight": weight, **pivot_defaults})
    return _find_cross_block_links(members, _find_unresolved_groups(members), rule)


def _find_cross_block_links(
    members: DataFrame, unresolved_groups: DataFrame, rule: LinkRule
) -> DataFrame:
    tiles = _cross_tiles(
        inner_join_events(
            unresolved_groups, salt_hot_keys(members, ["group"]), ["group"]
        )
    )
    return _link_tiles(tiles, rule).select("node", "root")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that have open members, with their open and closed block counts.

    There is always at least one closed block, even if it is empty, because members of an open block are only
    compared with each other when that block is paired with a later one.
    """
    open_blocks, closed_blocks = (
        F.ceil(
            F.sum(F.when(F.col("is_open") == is_open, F.col("weight"))) / CROSS_BLOCK
        )
        for is_open in (True, False)
    )
    block_counts = open_blocks.alias("open_blocks"), F.greatest(
        closed_blocks, F.lit(1)
    ).alias("closed_blocks")
    return materialize(
        members.groupBy("group").agg(*block_counts).where(F.col("open_blocks") > 0)
    )


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Deduplicate groups of two or more by membership, and return each with its pivot and block count."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
        F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
        F.ceil(F.sum("weight") / PIVOT_BLOCK).alias("blocks"),
    )
    by_membership = groups.where(F.col("size") > 1).groupBy(
        "size", "membership", "pivot", "blocks"
    )
    return by_membership.agg(F.min("group").alias("group")).drop("size", "membership")


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    is_pivot = F.col("node") == F.col("pivot")
    home_block = _hash_to_block("blocks")
    target_blocks = F.when(
        is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(home_block))
    return members.withColumn("block", F.explode(target_blocks)).withColumns(
        {
            "other_block": F.col("block"),
            "is_probe": F.lit(True),
            "is_settled": is_pivot,
            "is_passed_on": (F.col("blocks") > 1) & (F.col("block") == home_block),
        }
    )


def _cross_tiles(members: DataFrame) -> DataFrame:
    """Pair each open block with every later block. Closed blocks are numbered last."""
    is_open = F.col("is_open")
    open_blocks = F.col("open_blocks")
    home_block = F.when(is_open, _hash_to_block("open_blocks")).otherwise(
        open_blocks + _hash_to_block("closed_blocks")
    )
    partner_blocks = F.sequence(
        F.lit(0), open_blocks + F.when(is_open, F.col("closed_blocks")).otherwise(0) - 1
    )
    paired = (
        members.withColumn("home", home_block)
        .withColumn("partner", F.explode(partner_blocks))
        .where("partner != home")
    )
    return paired.withColumns(
        {
            "block": F.least("home", "partner"),
            "other_block": F.greatest("home", "partner"),
            "is_probe": F.col("home") < F.col("partner"),
            "is_passed_on": F.lit(False),
        }
    )


def _link_tiles(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    """Return members assigned a new ``root`` in their tile, plus the ``is_passed_on`` members with their payloads."""
    passthrough_cols = [
        "group",
        "node",
        "pivot",
        "weight",
        "centrality",
        "is_passed_on",
    ]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, _TILE_KEYS):
            nodes, is_probe, is_settled, is_passed_on = (
                np.asarray(tile[name])
                for name in ("node", "is_probe", "is_settled", "is_passed_on")
            )
            labels = _label_components(
                rule.sets(tile["payload"]), int(is_probe.sum()), is_settled, rule
            )
            in_pivot_component = is_settled.any() & (
                labels == labels[is_settled.argmax()]
            )
            roots = np.where(
                in_pivot_component,
                tile["pivot"].to_numpy(),
                _min_node_per_label(nodes, labels),
            )
            payloads = tile["payload"].take(
                pa.array(np.arange(len(tile)), mask=~is_passed_on)
            )
            computed_cols = {
                "payload": payloads,
                "is_settled": in_pivot_component,
                "root": roots,
            }
            result = pa.record_batch(
                {name: tile[name] for name in passthrough_cols} | computed_cols
            )
            yield result.filter(is_passed_on | (~is_settled & (roots != nodes)))

    projected = tiles.select(
        *passthrough_cols, "block", "other_block", "payload", "is_settled", "is_probe"
    )
    # The sort order is total, so a task retried after executor loss returns the same forest.
    ordered = repartition_for_fanout(projected, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, F.desc("is_probe"), F.desc("centrality"), "node"
    )
    base_schema = tiles.select(
        *passthrough_cols, "payload", "is_settled"
    ).schema.toNullable()
    return ordered.mapInArrow(link_partition, base_schema.add("root", "long"))


def _min_node_per_label(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Map each node to the smallest node with its label, matching the star graphs ``connected_components`` converges to."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]


def _label_components(
    sets: Ragged, n_probes: int, is_settled: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Label members by their component's representative, comparing the first ``n_probes`` with all later members."""
    labels = np.where(is_settled, is_settled.argmax(), np.arange(len(sets)))
    unique_items, item_ids = np.unique(sets.values, return_inverse=True)
    in_probe = np.zeros(len(unique_items), bool)
    for probe in range(n_probes):
        unconnected = np.flatnonzero(labels[probe + 1 :] != labels[probe])
        if not len(unconnected):
            break
        start, end = sets.offsets[probe : probe + 2]
        in_probe[item_ids[start:end]] = True
        overlaps = np.add.reduceat(
            in_probe[item_ids[end:]], sets.starts[probe + 1 :] - end, dtype=np.int64
        )
        in_probe[item_ids[start:end]] = False
        should_merge = np.zeros(len(labels), bool)
        should_merge[
            labels[
                rule.linked(sets, probe, unconnected + probe + 1, overlaps[unconnected])
            ]
        ] = True
        labels[should_merge[labels]] = labels[probe]
    return labels
