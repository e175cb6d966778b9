"""Allow or block URLs by host and path, using a sort-merge range join built only from DataFrame operations.

With its labels reversed, a host (``com.example.``) is a prefix of all its subdomains, and the keys that start
with a prefix form one interval of the sorted keys. These intervals are nested or disjoint, so a sweep over their
sorted endpoints can track the open ones on a stack. One sweep finds the rule hosts that match each URL, and a
second finds the longest path prefix under each host. URLs are only paired with matching rules, and the rules are
never broadcast, so this scales to the size of a public blocklist.
"""

from __future__ import annotations

import math
from base64 import b64encode
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import count_at_most, nested_literal
from wardlens.llm.tasks import sanitize_text
from wardlens.operators.skew import get_shuffle_partitions
from wardlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

RULES_PER_RANGE = 10_000
# Only the first key of each range is collected to the driver. Past this limit, the ranges get larger instead.
MAX_RANGES = 8192

_LANES_PER_TASK = 4
# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a given prefix.
_PREFIX_END_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    rules_per_range: int = RULES_PER_RANGE,
) -> DataFrame:
    """Return the id, ``url``, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's. The longest rule wins, with ties going to the longer host. If none matches, the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and has A-Z lower-cased; the path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows and null ids
    are preserved, and other columns are dropped. A rule with conflicting verdicts blocks, a null path is treated as
    empty, and a rule without a host or a valid verdict is ignored. URLs may have any length. Empty ``pages`` gives
    an empty result, and empty ``rules`` gives every page the default verdict.
    """
    rules = materialize(_normalize_rules(rules))
    urls = pages.groupBy(F.col(id_column).alias("id"), "url").agg(
        F.count("*").alias("rows")
    )
    url_parts = [
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    page = F.struct(
        "id",
        "url",
        "rows",
        _ascii_lower(url_parts[0]).alias("host"),
        url_parts[1].alias("path"),
    ).alias("page")

    rule_hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("entry")
    ).distinct()
    host_matches = _match_prefixes(
        urls.select(page).withColumn("key", _host_key(F.col("page.host"))),
        rule_hosts,
        rules_per_range,
    )

    page_hosts = host_matches.select("page", F.explode_outer("stack").alias("host_key"))
    rule = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    path_matches = _match_prefixes(
        page_hosts.select(
            "page", F.concat_ws("/", "host_key", "page.path").alias("key")
        ),
        rules.select(
            F.concat_ws("/", "host_key", "path").alias("key"),
            ranked_rule.alias("entry"),
        ),
        rules_per_range,
    )

    best_matches = path_matches.groupBy("page").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    )
    verdicts = best_matches.select(
        "page.*",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
    return (
        _replicate_rows(verdicts, F.col("rows"))
        .drop("rows")
        .withColumnRenamed("id", id_column)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where(
        F.col("host").rlike(r"^[^/?#]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    grouped = valid_rules.groupBy(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return grouped.agg(verdict.alias("verdict")).withColumn(
        "host_key", _host_key(F.col("host"))
    )


def _replicate_rows(
    df: DataFrame, num_copies: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times. Explodes in two steps, as a single array might not fit in memory."""
    chunks = df.withColumn(
        "done", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(num_copies - F.col("done"), F.lit(chunk_size))
    )
    return chunks.withColumn("repeat", F.explode(copy_indices)).select(df.columns)


def _match_prefixes(
    points: DataFrame, prefixes: DataFrame, prefixes_per_range: int
) -> DataFrame:
    """Return each ``page`` with a ``stack`` holding the ``entry`` of every prefix of its ``key``, shortest first.

    Keys are partitioned into ranges of about ``prefixes_per_range`` prefixes. To avoid skew from hot hosts, each
    range is salted into buckets (lanes) in proportion to its point count, and its stacks are replicated to each one.
    """
    key = F.col("key").cast("binary")
    boundaries = _compute_range_boundaries(
        prefixes.withColumn("key", key), prefixes_per_range
    )
    points = materialize(
        points.select(
            "page", key.alias("key"), count_at_most(boundaries, key).alias("range")
        )
    )
    num_lanes = _range_lane_count(points)

    stacks = _build_prefix_stacks(prefixes.withColumn("key", key), boundaries).where(
        num_lanes > 0
    )
    merged = stacks.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_lanes - 1))
    ).unionByName(
        points.withColumn("lane", F.pmod(F.hash("page"), num_lanes)),
        allowMissingColumns=True,
    )
    is_point = F.col("page").isNotNull()
    window = (
        Window.partitionBy("range", "lane")
        .orderBy("key", is_point)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return merged.select(
        "page", F.last("stack", ignorenulls=True).over(window).alias("stack")
    ).where(is_point)


def _compute_range_boundaries(prefixes: DataFrame, prefixes_per_range: int) -> Column:
    key_hash = F.xxhash64("key")
    boundaries = (
        prefixes.where(F.pmod(key_hash, F.lit(prefixes_per_range)) == 0)
        .orderBy(key_hash)
        .limit(MAX_RANGES)
        .select("key")
    )
    return nested_literal(
        [b64encode(key).decode() for (key,) in sorted(boundaries.collect())],
        "array<binary>",
    )


def _range_lane_count(points: DataFrame) -> Column:
    """Return the number of salt buckets (lanes) for a row's ``range``; null or 0 if the range has no points."""
    counts = dict(points.groupBy("range").count().collect())
    points_per_lane = max(
        sum(counts.values()) / (get_shuffle_partitions(points) * _LANES_PER_TASK), 1
    )
    lane_counts = [
        math.ceil(counts.get(range_id, 0) / points_per_lane)
        for range_id in range(max(counts, default=0) + 1)
    ]
    return F.get(nested_literal(lane_counts, "array<int>"), F.col("range"))


def _build_prefix_stacks(prefixes: DataFrame, boundaries: Column) -> DataFrame:
    """Return the stack of open intervals after each endpoint. Intervals are replicated to every range they overlap."""
    start = F.col("key")
    end = F.concat("key", F.lit(_PREFIX_END_SENTINEL))
    replicated = prefixes.withColumn(
        "range",
        F.explode(
            F.sequence(count_at_most(boundaries, start), count_at_most(boundaries, end))
        ),
    )
    push, pop = (
        F.struct(key.alias("key"), F.lit(step).alias("step"))
        for key, step in ((start, 1), (end, -1))
    )
    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = replicated.select("range", "entry", F.inline(F.array(push, pop)))
    events = materialize(
        events.withColumn("height", F.sum("step").over(window).cast("int"))
    )

    def last_pushed_at(height: int) -> Column:
        pushed_entry = F.when(
            (F.col("step") == 1) & (F.col("height") == height), F.col("entry")
        )
        return F.last(pushed_entry, ignorenulls=True).over(window)

    max_height = events.agg(F.max("height")).first()[0] or 1
    slots = F.array(*map(last_pushed_at, range(1, max_height + 1)))
    return events.select(
        "range", "key", F.slice(slots, 1, F.col("height")).alias("stack")
    )
