from __future__ import annotations

import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows
from wardlens.llm import mixing
from wardlens.llm.mixing import mix_sources, compute_sampling_rates

RATES_SCHEMA = "source string, rate double"


def poisson_pmf(count: int, rate: float) -> float:
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


@pytest.fixture
def corpus(spark):
    """Return ten-byte documents: 16,000 from one source and 4,000 with a null source."""
    source = F.when(F.col("id") % 5 > 0, "large").alias("source")
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), source
    )


def test_copy_counts_match_reference_inverse_cdf_sampling(spark, corpus):
    def sample_copy_count(hash_value: int, rate: float) -> int:
        uniform = (hash_value % 2**64 >> 11) / 2**53
        count = 0
        while uniform >= poisson_pmf(count, rate):
            uniform = uniform - poisson_pmf(count, rate)
            count = count + 1
        return count

    rates, seed = {"large": 0.7, None: 12.5}, 3
    hashed_rows = collect_sorted_rows(
        corpus,
        "doc_id",
        "source",
        F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"), F.expr("1L")),
    )
    expected = [
        (doc_id, copy)
        for doc_id, source, hash_value in hashed_rows
        for copy in range(sample_copy_count(hash_value, rates[source]))
    ]
    assert (
        collect_sorted_rows(
            mix_sources(corpus, frame(spark, RATES_SCHEMA, rates.items()), seed),
            "doc_id",
            "copy",
        )
        == expected
    )


def test_rows_with_colliding_shuffle_keys_are_preserved_and_contiguous(
    spark, monkeypatch, corpus
):
    monkeypatch.setattr(
        mixing,
        "_uniform",
        lambda hash_col: F.lit(0.5) + F.pmod(hash_col, F.lit(3)) / 16,
    )
    mixed_rows = (
        mix_sources(corpus, frame(spark, RATES_SCHEMA, [(None, 2.0)]))
        .select("shuffle_key", "doc_id")
        .collect()
    )
    assert [key for key, _ in groupby(key for key, _ in mixed_rows)] == [
        0.5,
        0.5625,
        0.625,
    ]
    assert Counter(doc_id for _, doc_id in mixed_rows) == dict.fromkeys(
        range(0, 20_000, 5), 2
    )


def test_sampling_rates_use_weights_or_default_to_sqrt_of_size(corpus):
    assert collect_sorted_rows(
        compute_sampling_rates(corpus, {"large": 1, None: 3, "absent": 9}, epochs=2)
    ) == [
        ("large", 160_000, 0.25, 0.625),
        (None, 40_000, 0.75, 7.5),
    ]
    assert [
        share
        for (share,) in collect_sorted_rows(
            compute_sampling_rates(corpus), "target_share"
        )
    ] == approx([1 / 3, 2 / 3])
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(corpus, {"large": -1})


@pytest.mark.parametrize("rate", [1e-4, 0.7, 12.5, 3000.0])
def test_cdf_tables_cover_full_poisson_distribution(spark, rate):
    _, min_count, cdf = mixing._build_poisson_cdf_tables(
        frame(spark, RATES_SCHEMA, [("a", rate)])
    ).first()
    pmf = [poisson_pmf(count, rate) for count in range(min_count + len(cdf))]
    assert cdf == approx(
        [math.fsum(pmf[: min_count + 1 + i]) for i in range(len(cdf))], abs=1e-10
    )
    assert math.fsum(pmf[:min_count]) < 1e-16 and cdf[-1] == 1


def test_copy_counts_are_poisson_and_shuffle_is_deterministic(corpus):
    rates_df = compute_sampling_rates(corpus, {"large": 1, None: 1})
    mixed_df = mix_sources(corpus, rates_df)
    rows = mixed_df.collect()
    assert not uses_python_udf(mixed_df)
    assert Counter(row.source for row in rows) == approx(
        {"large": 10_000, None: 10_000}, 0.04
    )

    copy_counts = Counter(row.doc_id for row in rows if row.source is None)
    frequencies = Counter(copy_counts[doc_id] for doc_id in range(0, 20_000, 5))
    assert [frequencies[count] / 4000 for count in range(8)] == approx(
        [poisson_pmf(n, 2.5) for n in range(8)], abs=0.025
    )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)

    keys = [row.shuffle_key for row in rows]
    assert keys == sorted(keys) and sum(
        row.source is None for row in rows[:1000]
    ) == approx(500, abs=70)
    assert (
        mix_sources(corpus.repartition(5), rates_df).collect()
        == rows
        != mix_sources(corpus, rates_df, seed=1).collect()
    )


def test_handles_high_sampling_rate_and_duplicate_rows(spark, splitting):
    docs = documents(
        spark, [(1, "rare", None, "tiny")] + [(None, "same", None, "echo")] * 3000
    )
    rows = mix_sources(
        docs, frame(spark, RATES_SCHEMA, [("tiny", 5000.0), ("echo", 1.0)])
    ).collect()
    assert Counter(row.source for row in rows) == approx(
        {"tiny": 5000, "echo": 3000}, 0.07
    )
    copy_indices = sorted(row.copy for row in rows if row.source == "tiny")
    assert copy_indices == list(range(len(copy_indices))) and len(
        {row.shuffle_key for row in rows}
    ) == len(rows)


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, None, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(90, None, None, "no text")]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=12))
    assert sorted(mixed_df.columns) == sorted([*docs.columns, "shuffle_key"])
    assert collect_sorted_rows(
        mixed_df.select("doc_id", "text", "rate").distinct()
    ) == [(*row[:2], "extra") for row in rows[:-1]]


def test_empty_corpus_or_weights_produce_empty_output(spark, corpus):
    assert mix_sources(
        documents(spark, []), compute_sampling_rates(documents(spark, []))
    ).isEmpty()
    assert mix_sources(corpus, compute_sampling_rates(corpus, {})).isEmpty()
