"""Split large groups of similar sets into small subgroups, such that every matching pair shares a subgroup.

Each member has ``values`` and a threshold ``need``. Two members match if ``2 * scale * overlap >= need_a + need_b``.
This covers both Jaccard and minimum-overlap thresholds. Two steps reduce the problem while preserving this form:

1. Centring. Each set is replaced by its symmetric difference from the group's consensus (its majority values).
   This preserves distances while removing shared boilerplate. Differences unique to one member are dropped too.
2. Prefix filtering. With values sorted rarest first, a matching pair's first shared value must be followed by enough
   others, so by the pigeonhole principle it is in a short prefix of both sets (Chaudhuri et al., 2006). Each prefix
   value becomes the key of a subgroup.

Subgroups that are still too large repeat both steps, so signatures grow as long as the group size requires. A pair
only needs comparing if at least one member is open (``is_open``); other pairs are already connected or are compared
in another subgroup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.ragged import Ragged
from wardlens.operators.joins import LookupTable, force_sort_merge_join
from wardlens.sources.scratch import materialize

# Groups with more open members than this are considered large and are candidates for splitting.
MAX_OPEN = 2048

# Copying a member to a subgroup costs about as much as this many pair comparisons. A split must cut the cost by 10%.
PAIRS_PER_COPY = 64
_COST_AFTER_SPLIT = 0.9

_MEMBER_COLUMNS = ["group", "node", "is_open", "values", "need"]


@dataclass(frozen=True)
class GroupSplit:
    """The ``links`` (``node``, ``root``) found without comparison, and the group members still to be compared.

    ``parts`` holds groups with few open members. ``indivisible`` holds large groups that are not worth splitting.
    """

    links: DataFrame
    parts: DataFrame
    indivisible: DataFrame


def split_large_groups(members: DataFrame, scale: int) -> GroupSplit:
    """Iteratively split large groups, given rows of ``group``, ``node``, ``is_open``, ``values`` and ``need``."""
    links, subgroups, indivisible = [], [], []
    large_groups = materialize(members.select(_MEMBER_COLUMNS))
    is_large = F.col("n_open") > MAX_OPEN
    while True:
        centred = _with_min_overlap(
            materialize(_diff_from_consensus(large_groups, scale)), scale
        )
        links.append(centred.where(F.col("overlap") <= 0).select("node", "root"))
        centred = _minimize_open_members(centred, F.col("overlap") > 0)

        large_groups = centred.where(is_large)
        signatures = _build_signature_lookup(large_groups)
        groups_to_split = _find_groups_to_split(large_groups, signatures.table)
        indivisible.append(
            groups_to_split.join_to(large_groups, "left_anti").select(_MEMBER_COLUMNS)
        )
        split = materialize(
            _split(groups_to_split.join_to(large_groups, "left_semi"), signatures)
        )
        split = _minimize_open_members(split, F.col("starts_here"))
        subgroups += [
            df.where(~is_large).select(_MEMBER_COLUMNS) for df in (centred, split)
        ]
        large_groups = split.where(is_large).select(_MEMBER_COLUMNS)
        if large_groups.isEmpty():
            return GroupSplit(
                *(
                    reduce(DataFrame.unionByName, dfs)
                    for dfs in (links, subgroups, indivisible)
                )
            )


def _diff_from_consensus(members: DataFrame, scale: int) -> DataFrame:
    """Replace each set with its symmetric difference from the consensus, rarest first, dropping unshared values."""
    sizes = LookupTable(
        members.groupBy("group").agg(F.count("*").alias("size")), ["group"]
    )
    counts = members.select(
        "group", "node", F.explode("values").alias("value")
    ).groupBy("group", "value")
    counts = counts.agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("holders")
    ).where("count > 1")
    counts = materialize(sizes.join_to(counts, "inner"))
    consensus = counts.where(2 * F.col("count") > F.col("size")).groupBy("group")
    consensus = LookupTable(
        consensus.agg(F.collect_list("value").alias("usual")), ["group"]
    )
    diff_counts = counts.withColumn(
        "count", F.least("count", F.col("size") - F.col("count"))
    ).where("count > 1")

    consensus_values = F.coalesce("usual", F.array().cast("array<long>"))
    symmetric_diff = F.concat(
        F.array_except("values", consensus_values),
        F.array_except(consensus_values, "values"),
    )
    threshold = F.col("need") + scale * (F.size("differences") - F.size("values")).cast(
        "long"
    )
    diffs = (
        consensus.join_to(members)
        .withColumn("differences", symmetric_diff)
        .withColumn("need", threshold)
    )
    diffs = diffs.select(
        "group",
        "node",
        "is_open",
        "need",
        F.explode_outer("differences").alias("value"),
    )
    # Values that occur in the same members, such as the shingles around one word, sort next to each other.
    sort_key = F.when(F.col("count").isNotNull(), F.struct("count", "holders", "value"))
    diffs_with_counts = LookupTable(
        diff_counts.drop("size"), ["group", "value"]
    ).join_to(diffs)
    sorted_values = F.sort_array(F.collect_list(sort_key))["value"]
    return diffs_with_counts.groupBy("group", "node", "is_open", "need").agg(
        sorted_values.alias("values")
    )


def _with_min_overlap(members: DataFrame, scale: int) -> DataFrame:
    """Add ``root``, the group member with the lowest ``need``, and the minimum ``overlap`` required to match it.

    Members with too few values to match are dropped. Any two that match without sharing a value also match the root.
    """
    roots = members.groupBy("group").agg(F.min(F.struct("need", "node")).alias("least"))
    roots = roots.select(
        "group",
        F.col("least.need").alias("least_need"),
        F.col("least.node").alias("root"),
    )
    min_overlap = F.ceil((F.col("need") + F.col("least_need")) / (2 * scale)).cast(
        "int"
    )
    members = (
        LookupTable(roots, ["group"])
        .join_to(members, "inner")
        .withColumn("overlap", min_overlap)
    )
    return members.where(F.size("values") >= F.col("overlap")).drop("least_need")


def _minimize_open_members(members: DataFrame, alt_is_open: Column) -> DataFrame:
    """Per group, use whichever of the equally valid flags ``is_open`` and ``alt_is_open`` marks fewer members.

    Adds the group's ``size`` and ``n_open``, and drops groups with no pairs to compare.
    """
    members = members.withColumn("also_open", alt_is_open)
    counts = F.count_if("is_open"), F.count_if("also_open")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.least(*counts).alias("n_open"),
        (counts[1] < counts[0]).alias("changes"),
    )
    members = LookupTable(
        group_stats.where("size > 1 AND n_open > 0"), ["group"]
    ).join_to(members, "inner")
    is_open = F.when(F.col("changes"), F.col("also_open")).otherwise(F.col("is_open"))
    return members.withColumn("is_open", is_open).drop("also_open", "changes")


def _explode_prefix_values(members: DataFrame) -> DataFrame:
    """Explode each member's prefix into rows of ``value``, its index ``place`` and the preceding value ``before``."""
    prefix = F.slice(
        "values", 1, F.size("values") - F.greatest("overlap", F.lit(1)) + 1
    )
    exploded = members.select("*", F.posexplode(prefix).alias("place", "value"))
    prev_value = F.get("values", F.col("place") - 1).alias("before")
    return exploded.select("group", "node", "is_open", "place", "value", prev_value)


def _comparison_cost() -> Column:
    size = F.col("size").cast("double")
    n_open = F.col("n_open")
    return n_open * (size - (n_open + 1) / 2) + PAIRS_PER_COPY * size


def _build_signature_lookup(members: DataFrame) -> LookupTable:
    """Map each prefix ``value`` to its subgroup's ``size``, ``n_open`` and most frequent predecessor (``forerunner``).

    Two members that both contain that predecessor are already compared in an earlier subgroup.
    """
    counts = _explode_prefix_values(members).groupBy("group", "value", "before")
    counts = counts.agg(
        F.count("*").alias("size"), F.count_if("is_open").alias("n_open")
    )
    top_predecessor = F.max(
        F.when(F.col("before").isNotNull(), F.struct("size", "before"))
    )
    subgroups = counts.groupBy("group", "value").agg(
        F.least(F.sum("n_open"), F.sum("size") - top_predecessor["size"]).alias(
            "n_open"
        ),
        F.sum("size").alias("size"),
        top_predecessor["before"].alias("forerunner"),
    )
    return LookupTable(subgroups.where("size > 1 AND n_open > 0"), ["group", "value"])


def _find_groups_to_split(members: DataFrame, subgroups: DataFrame) -> LookupTable:
    baseline_costs = members.select(
        "group", (-_COST_AFTER_SPLIT * _comparison_cost()).alias("cost")
    ).distinct()
    costs = baseline_costs.unionByName(
        subgroups.select("group", _comparison_cost().alias("cost"))
    ).groupBy("group")
    return LookupTable(
        costs.agg(F.sum("cost").alias("change")).where("change < 0").select("group"),
        ["group"],
    )


def _split(members: DataFrame, signatures: LookupTable) -> DataFrame:
    """Copy each member to its subgroups, keeping only its values from the subgroup's key value onwards."""
    assignments = signatures.join_to(_explode_prefix_values(members), "inner").groupBy(
        "group", "node"
    )
    assignments = assignments.agg(
        F.collect_list(F.struct("place", "value", "forerunner")).alias("starts")
    )
    return (
        members.join(force_sort_merge_join(assignments), ["group", "node"])
        .select(*_MEMBER_COLUMNS, F.inline("starts"))
        .select(
            F.xxhash64("group", "value").alias("group"),
            *("node", "is_open", "need"),
            F.slice("values", F.col("place") + 1, F.size("values")).alias("values"),
            (~F.array_contains("values", F.col("forerunner")).eqNullSafe(True)).alias(
                "starts_here"
            ),
        )
    )


@dataclass(frozen=True)
class _SetsWithMinOverlap(Ragged):
    needs: np.ndarray


@dataclass(frozen=True)
class MinOverlapRule:
    """Match predicate for subgroup members, given as structs of ``values`` and ``need``."""

    scale: int

    def sets(self, payloads: pa.StructArray) -> _SetsWithMinOverlap:
        """Build the sets from payloads, padding each with the same sentinel value so that none is empty."""
        values, thresholds = payloads.flatten()
        sets = Ragged.of_lists(values).padded(1)
        return _SetsWithMinOverlap(
            sets.values, sets.offsets, thresholds.to_numpy() + self.scale
        )

    def linked(
        self,
        sets: _SetsWithMinOverlap,
        probe: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        return candidates[
            2 * self.scale * overlaps >= sets.needs[probe] + sets.needs[candidates]
        ]
