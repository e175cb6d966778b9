from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_sorted_rows, sorted_rows, spark_settings, task_totals
from wardlens.llm.documents import DocumentLookup, document_key, wrap_with_key
from wardlens.operators.joins import MAX_BROADCAST_BYTES_SETTING
from wardlens.sources.scratch import materialize

MATCHED_ROWS = [
    (None, "no id"),
    (1, None),
    (2, "shared id"),
    *((doc_id, f"text {doc_id}") for doc_id in range(10, 40)),
]
UNMATCHED_ROWS = [
    (None, "other"),
    (2, "other"),
    (3, ""),
    *((doc_id, f"text {doc_id}") for doc_id in range(40, 240)),
]


@pytest.mark.usefixtures("splitting")
@pytest.mark.parametrize(
    "limit", ["32000000", "100", "0"], ids=["broadcast", "crowded filter", "shuffle"]
)
def test_all_join_strategies_return_same_rows(spark, limit):
    matched_rows = MATCHED_ROWS + MATCHED_ROWS[:1] * 100
    docs = materialize(
        with_conflicting_columns(documents(spark, matched_rows + UNMATCHED_ROWS))
    )
    with spark_settings(spark, {MAX_BROADCAST_BYTES_SETTING: limit}):
        lookup = DocumentLookup(
            documents(spark, MATCHED_ROWS).select(
                *document_key(), F.lit(1).alias("mark")
            )
        )
        inner_df, anti_df, left_df = (
            lookup.join_to(wrap_with_key(docs), how)
            for how in ("inner", "left_anti", "left")
        )
    assert collect_sorted_rows(inner_df, "doc_id", "document.text") == sorted_rows(
        matched_rows
    )
    assert collect_sorted_rows(anti_df, "doc_id", "document.text") == sorted_rows(
        UNMATCHED_ROWS
    )
    assert anti_df.select("document.*").dtypes == docs.dtypes
    expected_left_rows = [(*row, 1) for row in matched_rows] + [
        (*row, None) for row in UNMATCHED_ROWS
    ]
    assert collect_sorted_rows(
        left_df, "doc_id", "document.text", "mark"
    ) == sorted_rows(expected_left_rows)


def test_lookup_above_broadcast_threshold_shuffles_few_unmatched_rows(spark, tmp_path):
    docs = spark.range(50_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    with spark_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "8000"}):
        lookup = DocumentLookup(docs.where("doc_id < 1000").select(*document_key()))
        unmatched_df = lookup.join_to(wrap_with_key(docs), "left_anti")
    with task_totals(spark, tmp_path) as metrics:
        materialize(unmatched_df)
    assert (
        not lookup.is_small
        and metrics["wrote"] == 49_000
        and metrics["shuffled"] < 3000
    )
