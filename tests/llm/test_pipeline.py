"""Test the pipeline on a synthetic corpus with one injected defect per stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import frame, collect_sorted_rows, sorted_rows
from wardlens.llm import jobs
from wardlens.sources.scratch import materialize

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 8)
ORIGINAL = generate_text("original", 200)

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang, f"s{doc_id % 2}")
    for doc_id, lang in enumerate(list(SYLLABLES) * 10)
]
CLEAN_ROWS += [
    (30, generate_text("long", 30_000), None, None),
    (None, generate_text("no id", 80), "aa", "s0"),
]
DIRTY_ROWS = [
    (40, None),
    (41, ""),
    (42, "1234 5678"),
    (50, f"{generate_text(50, 40)}\n{FOOTER}"),
    (51, FOOTER),
    (52, f"{FOOTER}\n{generate_text(52, 40)}"),
    (60, ORIGINAL),
    (60, ORIGINAL),
    (61, replace_words(ORIGINAL, [50, 150])),
    (70, f"{generate_text(70, 60)} {replace_words(ITEM, [7, 15, 22])}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    frame(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return tmp_path


def test_each_stage_removes_only_its_injected_defect(spark, folder):
    docs = input_df = materialize(
        with_conflicting_columns(documents(spark, CLEAN_ROWS + DIRTY_ROWS))
    )
    remaining_dirty_ids = {
        "language_id": [50, 51, 52, 60, 60, 61, 70],
        "line_dedup": [50, 52, 60, 60, 61, 70],
        "near_dedup": [50, 52, 60, 70],
        "decontamination": [50, 52, 60],
    }
    *filters, (_, mix) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(remaining_dirty_ids)
    for name, stage in filters:
        docs = materialize(stage(spark, docs, str(folder)))
        assert docs.dtypes == input_df.dtypes
        assert [
            doc_id
            for (doc_id,) in collect_sorted_rows(docs.where("doc_id >= 40"), "doc_id")
        ] == remaining_dirty_ids[name]
        assert (
            collect_sorted_rows(
                docs.where("doc_id < 40 OR doc_id IS NULL"),
                "doc_id",
                "text",
                "lang",
                "source",
            )
            == CLEAN_ROWS
        )
    trimmed_rows = collect_sorted_rows(
        docs.where("doc_id = 50"), "text", "n_chars", "score"
    )
    assert trimmed_rows == [
        (generate_text(50, 40), len(generate_text(50, 40)), "extra")
    ]

    mixed_rows = collect_sorted_rows(mix(spark, docs, str(folder)), "doc_id", "text")
    assert len(mixed_rows) > len(set(mixed_rows)) and set(mixed_rows) <= set(
        collect_sorted_rows(docs, "doc_id", "text")
    )


EDGE_CASE_ROWS = [
    (doc_id, text, "aa", "s0") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [
    (20, ORIGINAL, "aa", None),
    (21, ITEM, None, None),
    (None, generate_text("no id", 30), None, "s1"),
] * 2


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [4, 5, 8, 20, 20, 21, 21, None, None]),
        ("line_dedup", [3, 4, 5, 6, 7, 8, 20, 20, 21, 21, None, None]),
        ("near_dedup", [0, 1, 2, 3, 4, 6, 7, 8, 20, 21, None]),
        ("decontamination", [*range(9), 20, 20, None, None]),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, folder, name, kept_ids):
    docs = materialize(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(folder))
    rows_by_id = {row[0]: row for row in EDGE_CASE_ROWS}
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang", "source") == [
        rows_by_id[doc_id] for doc_id in kept_ids
    ]


def test_mix_stage_handles_edge_case_rows(spark, folder):
    rows = EDGE_CASE_ROWS + EDGE_CASE_ROWS[:3] * 20
    mixed_rows = corpus_pipeline.mix(
        spark,
        materialize(with_conflicting_columns(documents(spark, rows))),
        str(folder),
    ).collect()
    assert (
        set(EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[-3:])
        <= {tuple(row[:4]) for row in mixed_rows}
        <= set(rows)
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )


def test_language_filter_keeps_prose_and_drops_unknown_scripts_and_junk_regardless_of_label(
    spark, sample_dir
):
    out_of_distribution_texts = [
        "هذا نص قصير مكتوب باللغة العربية لاختبار المرشح.",
        "这是一段用来测试过滤器的中文文本。",
        "Αυτό είναι ένα σύντομο ελληνικό κείμενο για τη δοκιμή.",
        "Это короткий русский текст для проверки фильтра.",
        random.Random(1).randbytes(300).hex(" "),
        random.Random(2).randbytes(300).hex(),
        "z" * 500,
    ]
    injected_df = documents(
        spark,
        [
            (-1, text * 5, lang)
            for text in out_of_distribution_texts
            for lang in (None, "fr")
        ],
    )
    sample_df = jobs.read_table(spark, sample_dir, "documents")
    kept_ids = set(
        collect_sorted_rows(
            corpus_pipeline.filter_language(
                spark, sample_df.unionByName(injected_df), sample_dir
            ),
            "doc_id",
        )
    )
    high_quality_ids = collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "labels").where("quality = 1"), "doc_id"
    )
    assert (
        (-1,) not in kept_ids
        and len(kept_ids) >= 0.97 * sample_df.count()
        and len(kept_ids.intersection(high_quality_ids)) >= 0.99 * len(high_quality_ids)
    )


def test_pipeline_deduplicates_and_decontaminates_sample_documents(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    output_texts = [
        text
        for _, text in sorted_rows(set(collect_sorted_rows(mixed_df, "doc_id", "text")))
    ]
    benchmark_items = [
        item
        for (item,) in collect_sorted_rows(
            jobs.read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    input_texts = [
        text
        for (text,) in collect_sorted_rows(
            jobs.read_table(spark, sample_dir, "documents"), "text"
        )
    ]
    assert len(set(input_texts)) < len(input_texts) and any(
        item in text for item in benchmark_items for text in input_texts
    )
    assert (
        0.4 * len(input_texts)
        < len(set(output_texts))
        == len(output_texts)
        < mixed_df.count()
    )
    assert not any(item in text for item in benchmark_items for text in output_texts)


def test_pipeline_handles_empty_corpus(spark, folder):
    docs = documents(spark, [])
    docs.write.parquet(str(folder / "documents.parquet"))
    mixed_df = corpus_pipeline.run(spark, str(folder))
    assert mixed_df.isEmpty() and mixed_df.columns == [
        *docs.columns,
        "copy",
        "shuffle_key",
    ]
