"""Co-occurrence counting and repeated-pair detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import salted_join
from wardlens.operators.ordered import last_row_per_key
from wardlens.sources.scratch import materialize

ITEMS_PER_TILE = 64

PAIR_COLUMNS = ["item_a", "item_b"]


def count_co_occurrences(
    df: DataFrame, occasion_cols: Sequence[str], item_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occasions`` shared by each pair of items, with ``item_a < item_b``.

    An occasion is a group of rows with the same ``occasion_cols`` values. ``by`` is a subset of those columns to
    group the counts by. Intended for items with bounded cardinality, such as drugs.

    Each occasion's items are split into tiles, and tile pairs are shuffled instead of item pairs. This spreads a
    large occasion across many tasks, and a recurring combination, such as a daily regimen, is exploded only once
    and weighted by its count.
    """
    first_tile_starts = F.sequence(F.lit(1), F.size("_items"), F.lit(ITEMS_PER_TILE))
    second_tile_starts = F.sequence("_first", F.size("_items"), F.lit(ITEMS_PER_TILE))
    return (
        df.groupBy(*occasion_cols)
        .agg(F.sort_array(F.collect_set(item_col)).alias("_items"))
        .where(F.size("_items") > 1)
        .withColumn("_first", F.explode(first_tile_starts))
        .withColumn("_second", F.explode(second_tile_starts))
        .groupBy(
            *by,
            F.slice("_items", "_first", ITEMS_PER_TILE).alias("item_a"),
            F.slice("_items", "_second", ITEMS_PER_TILE).alias("item_b"),
        )
        .agg(F.count("*").alias("occasions"))
        .withColumn("item_a", F.explode("item_a"))
        .withColumn("item_b", F.explode("item_b"))
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy(*by, *PAIR_COLUMNS)
        .agg(F.sum("occasions").alias("occasions"))
    )


def find_repeated_pairs(
    memberships: DataFrame, occasion_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return the item pairs that share at least two occasions. Input rows must be unique by occasion and item.

    Uses exact prefix filtering. The smaller of two shared occasions cannot be either item's largest, so
    candidates are generated without each item's largest occasion and then verified against only that
    occasion. A catch-all occasion with a very large number of items therefore generates no candidate pairs.
    """
    shared = _filter_shared_occasions(memberships, occasion_cols, item_col)
    largest = materialize(last_row_per_key(shared, ["item"], ["occasion"]))
    candidates = _count_pairs(shared.join(largest, ["item", "occasion"], "left_anti"))

    for this_col, other_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        other_memberships = shared.select(
            F.col("item").alias(other_col), "occasion", F.lit(1).alias("attends")
        )
        with_largest = _join_pairs(
            candidates, largest.withColumnRenamed("item", this_col), [this_col], "inner"
        )
        checked = _join_pairs(
            with_largest, other_memberships, [other_col, "occasion"], "left"
        )
        candidates = checked.select(
            *PAIR_COLUMNS,
            (F.col("occasions") + F.zeroifnull("attends")).alias("occasions"),
        )
    return candidates.where(F.col("occasions") > 1).select(PAIR_COLUMNS)


def find_repeated_pair_links(
    memberships: DataFrame, occasion_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return :func:`find_repeated_pairs` as a compact edge list, for when many items share several occasions.

    Each row links ``item`` to ``other``, and ``partners`` is the number of the item's partners it represents. The
    edges yield the same connected components as the full set of pairs. Items with the same set of large occasions
    form a group (``circle``), and groups are paired using their minimum item as the representative. Individual
    items are paired only within small occasions.
    """
    shared = _filter_shared_occasions(memberships, occasion_cols, item_col)
    is_large = F.col("occasion.size") > ITEMS_PER_TILE
    large_memberships = shared.where(is_large)
    pairs = _count_pairs(shared.where(~is_large))
    if large_memberships.isEmpty():
        return _symmetrize_pairs(pairs.where(F.col("occasions") > 1)).withColumn(
            "partners", F.lit(1)
        )

    groups, item_to_group = _group_by_large_occasions(large_memberships)
    group_occasions = materialize(
        large_memberships.join(groups.select(F.col("circle").alias("item")), "item")
    )
    cross_group_links = _symmetrize_pairs(
        find_repeated_pairs(group_occasions, ["occasion"], "item")
    )
    self_links = groups.where(F.col("crowds") > 1).select(
        F.col("circle").alias("item"), F.col("circle").alias("other")
    )
    group_sizes = groups.select(F.col("circle").alias("other"), "members")
    group_links = materialize(
        _join_pairs(
            cross_group_links.unionByName(self_links), group_sizes, ["other"], "inner"
        )
    )
    # A group linked to any other group also links to itself, so subtract 1 to exclude the item from its own count.
    partner_counts = group_links.groupBy(F.col("item").alias("circle")).agg(
        (F.sum("members") - 1).alias("partners")
    )
    member_links = salted_join(
        item_to_group, partner_counts, ["circle"], "inner"
    ).withColumnRenamed("circle", "other")

    shared_large_count = F.zeroifnull("shared_crowds")
    pairs = _with_shared_large_occasions(pairs, item_to_group, group_occasions)
    direct_links = _symmetrize_pairs(
        pairs.where(
            (shared_large_count < 2) & (F.col("occasions") + shared_large_count > 1)
        )
    )
    return (
        direct_links.withColumn("partners", F.lit(1))
        .unionByName(member_links)
        .unionByName(group_links.select("item", "other", F.lit(0).alias("partners")))
    )


def _join_pairs(
    pairs: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Materialize the pairs and join on one side. The join is salted because a hot key can appear in most pairs."""
    return salted_join(materialize(pairs), table, keys, how)


def _filter_shared_occasions(
    memberships: DataFrame, occasion_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return ``item`` and ``occasion``, a ``(size, key)`` struct, for occasions with at least two items."""
    sizes = (
        memberships.groupBy(*occasion_cols)
        .agg(F.count("*").alias("_size"))
        .where(F.col("_size") > 1)
    )
    occasion = F.struct(
        F.col("_size").alias("size"), F.struct(*occasion_cols).alias("key")
    ).alias("occasion")
    return materialize(
        salted_join(memberships, sizes, occasion_cols, "inner").select(
            F.col(item_col).alias("item"), occasion
        )
    )


def _count_pairs(memberships: DataFrame) -> DataFrame:
    """Count shared occasions per pair. Items are hashed into tiles first to avoid collecting a whole large occasion."""
    num_tiles = F.ceil(F.col("occasion.size") / ITEMS_PER_TILE)
    tile = F.pmod(F.xxhash64("item"), num_tiles)
    replicated = memberships.withColumn(
        "partner_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    low_tile = F.least(tile, "partner_tile")
    high_tile = F.greatest(tile, "partner_tile")
    item_lists = (
        F.collect_list(F.when(tile == tile_id, F.col("item")))
        for tile_id in (low_tile, high_tile)
    )
    return (
        replicated.groupBy("occasion", low_tile.alias("low"), high_tile.alias("high"))
        .agg(
            *(
                item_list.alias(name)
                for item_list, name in zip(item_lists, ("one", "other"))
            )
        )
        .withColumn("one", F.explode("one"))
        .withColumn("other", F.explode("other"))
        .where((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("occasions"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    def build_link(item_col: str, other_col: str) -> Column:
        return F.struct(F.col(item_col).alias("item"), F.col(other_col).alias("other"))

    return pairs.select(
        F.inline(F.array(build_link(*PAIR_COLUMNS), build_link(*PAIR_COLUMNS[::-1])))
    )


def _group_by_large_occasions(
    large_memberships: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Group items that have the same set of large occasions, comparing sets by 128-bit digest.

    Returns the groups, each with an ID (``circle``), item count (``members``) and large-occasion count
    (``crowds``), along with the item-to-group mapping.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "occasion")) for seed in (1, 2))
    )
    digests = materialize(
        large_memberships.groupBy("item").agg(
            F.count("*").alias("crowds"), digest.alias("digest")
        )
    )
    group_keys = ["crowds", "digest"]
    groups = materialize(
        digests.groupBy(*group_keys).agg(
            F.min("item").alias("circle"), F.count("*").alias("members")
        )
    )
    return groups.drop("digest"), materialize(
        salted_join(digests, groups, group_keys, "inner").select("item", "circle")
    )


def _with_shared_large_occasions(
    pairs: DataFrame, item_to_group: DataFrame, group_occasions: DataFrame
) -> DataFrame:
    """Add ``shared_crowds``, the number of large occasions each pair shares, or null if there are none."""
    group_cols = ["circle_a", "circle_b"]
    for item_col, group_col in zip(PAIR_COLUMNS, group_cols):
        pairs = _join_pairs(
            pairs, item_to_group.toDF(item_col, group_col), [item_col], "left"
        )
    pairs = materialize(pairs)
    occasions_a, occasions_b = (
        group_occasions.withColumnRenamed("item", group_col) for group_col in group_cols
    )
    with_occasions_a = _join_pairs(
        pairs.select(group_cols).dropna().distinct(), occasions_a, ["circle_a"], "inner"
    )
    shared = _join_pairs(
        with_occasions_a, occasions_b, ["circle_b", "occasion"], "inner"
    )
    return salted_join(
        pairs,
        shared.groupBy(*group_cols).agg(F.count("*").alias("shared_crowds")),
        group_cols,
    )
