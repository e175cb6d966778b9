"""Tests for URL filtering. All hosts and rules are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import lower_ascii, uses_python_udf, with_conflicting_columns
from tests.support import frame, collect_sorted_rows, sorted_rows
from wardlens.llm import url_filter
from wardlens.llm.jobs import URL_RULES
from wardlens.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id long, url string"


def reference_url_verdict(page_id, url, rules) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        page_id,
        url,
        host,
        path,
        *max(matching_rules, default=(0, 0, None, "allow"))[2:],
    )


@pytest.mark.parametrize("rules_per_range", [3, 10_000])
def test_nested_rules_match_brute_force_reference(spark, rules_per_range):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return (
            "/" + "".join(rng.choices("x/😀", k=rng.randint(0, 5)))
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (
            page_id,
            f"http://{random_host()}{random_path()}{rng.choice(['', '?x/', '#x'])}",
        )
        for page_id in range(1500)
    ]
    verdicts_df = apply_url_rules(
        frame(spark, PAGES_SCHEMA, pages),
        frame(spark, RULE_SCHEMA, rules),
        rules_per_range=rules_per_range,
    )
    assert collect_sorted_rows(verdicts_df) == [
        reference_url_verdict(*page, rules) for page in pages
    ]
    assert not uses_python_udf(verdicts_df)


def test_edge_case_urls_and_rules(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/a": ("www.example.com/en/", "allow"),
        "http://a.b.example.com/en/" + "x" * 100_000: ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://example.com?/en/": (None, "unsure"),
        "http://example.com:80/en/": (None, "unsure"),
        "x://a.net/fr/\n://b.com/": ("net/fr/", "block"),
        "http://both.org": ("both.org", "block"),
        "http://unknown.org/": (None, "unsure"),
        "example.com/en/": (None, "unsure"),
        "": (None, "unsure"),
        None: (None, "unsure"),
    }
    edge_case_rules = [
        ("Both.org", None, "allow"),
        ("both.org", "", "block"),
        (None, "", "block"),
        ("unknown.org", "", None),
    ]
    pages = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    rules_df = frame(spark, RULE_SCHEMA, URL_RULES * 2 + edge_case_rules)
    verdicts_df = apply_url_rules(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, pages)),
        rules_df,
        default="unsure",
    )
    assert collect_sorted_rows(
        verdicts_df, "page_id", "url", "rule", "verdict"
    ) == sorted_rows((*p, *expected[p[1]]) for p in pages)


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(
        frame(spark, PAGES_SCHEMA, []), frame(spark, RULE_SCHEMA, URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        frame(spark, PAGES_SCHEMA, [(1, "a://b/c")]), frame(spark, RULE_SCHEMA, [])
    )
    assert collect_sorted_rows(unmatched_df) == [
        (1, "a://b/c", "b", "/c", None, "allow")
    ]


@pytest.mark.usefixtures("splitting")
def test_skewed_host_is_split_across_partitions(spark):
    page_keys_df = spark.range(20_000).select(
        F.struct("id").alias("page"), F.lit("com.hot.").alias("key")
    )
    matched_df = url_filter._match_prefixes(
        page_keys_df,
        frame(spark, "key string, entry int", [("com.", 1), ("com.hot.", 2)]),
        100,
    )
    partition_counts_df = (
        matched_df.where(F.col("stack") == F.lit([1, 2]))
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 7000
