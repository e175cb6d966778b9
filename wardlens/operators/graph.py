"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a grouped minimum and a join with high-degree nodes salted, so no adjacency list has to be collected
in a single task. The number of steps is logarithmic, rather than linear, in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import join_null_safe
from wardlens.operators.skew import HotKeys, add_salt, target_rows_per_task
from wardlens.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its ``component``. The smallest node itself has no row."""
    edge_cols = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("neighbour")
    edges = materialize(
        df.where(F.col(src_col) != F.col(dst_col)).select(*edge_cols).distinct()
    )
    while True:
        has_converged, is_skewed = _check_convergence_and_skew(edges)
        if has_converged:
            return edges.withColumnRenamed("neighbour", "component")
        # Large-star never increases a node's number of smaller neighbours, so both steps can use the same hot keys.
        hot_keys = (
            HotKeys.find(_symmetrize_edges(edges), ["node"]) if is_skewed else None
        )
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))


def _edge(node: str, neighbour: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(F.array(_edge("node", "neighbour"), _edge("neighbour", "node")))
    )


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("smallest")
    )
    return join_null_safe(
        add_salt(edges, hot_keys, distinct=True), min_neighbours, ["node"], "inner"
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot_keys).where(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    new_edges = F.inline(
        F.array(_edge("node", "smallest"), _edge("neighbour", "smallest"))
    )
    return (
        _with_min_neighbour(edges, hot_keys)
        .select(new_edges)
        .where(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether all nodes with a smaller neighbour are leaves, and whether any degree is too high for one task."""
    is_inner = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("is_inner"), F.count("*").alias("degree"))
    )
    any_inner, max_degree, total_degree = nodes.agg(
        F.bool_or("is_inner"), F.max("degree"), F.sum("degree")
    ).first()
    return not any_inner, bool(max_degree) and max_degree > target_rows_per_task(
        edges, total_degree
    )
