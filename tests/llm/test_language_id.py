"""The languages aa, bb and cc are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardlens.llm import jobs, language_id, segments
from wardlens.llm.gru import MAX_GATE, PAD, ByteGru, build_padded_batch
from wardlens.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from wardlens.llm.ragged import Ragged
from wardlens.llm.spelling import fit_spelling_model

FAST_TRAINING_CONFIG = TrainingConfig(steps=80)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        rows[0],
        (None, "kato", "aa"),
        (90, None, "dd"),
        (91, "1", "dd"),
        (92, "x"),
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING_CONFIG)


@pytest.fixture
def network() -> ByteGru:
    return ByteGru.untrained(
        units=3, labels=3, random=np.random.default_rng(0), dtype=np.float64
    )


def build_lanes(*texts: bytes) -> np.ndarray:
    lengths = np.array(list(map(len, texts)))
    return build_padded_batch(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths
    )


def test_backpropagation_matches_finite_differences(network):
    symbols = build_lanes(b"abcab", b"ca", b"bbb")
    labels = np.array([0, 2, 1])
    rng = np.random.default_rng(1)

    def compute_perturbed_loss(weight: np.ndarray, delta: np.ndarray) -> float:
        weight += delta
        probs = network.probabilities(symbols)[:, labels, np.arange(3)]
        weight -= delta
        return -np.log(probs[symbols != PAD]).mean()

    for weight, gradient in zip(network.weights, network.gradients(symbols, labels)):
        for _ in range(5):
            delta = 1e-5 * rng.normal(size=weight.shape)
            if weight is network.inputs:
                delta[:, [PAD, -1]] = 0
            finite_diff = (
                compute_perturbed_loss(weight, delta)
                - compute_perturbed_loss(weight, -delta)
            ) / 2
            assert finite_diff == approx((gradient * delta).sum(), 1e-5)


def test_network_is_bidirectional_and_ignores_padding(network):
    symbols = build_lanes(b"abc", b"abx", b"xbc", b"longer")
    baseline, changed_end, changed_start, _ = network.probabilities(symbols).transpose(
        2, 0, 1
    )
    assert baseline[1] != approx(changed_end[1]) and baseline[1] != approx(
        changed_start[1]
    )
    assert baseline[:3] == approx(network.probabilities(build_lanes(b"abc"))[:, :, 0])


def reference_forward_pass(network: ByteGru, text: bytes) -> np.ndarray:
    logits = np.tile(network.bias.T, (len(text), 1)).astype(float)
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj = network.inputs[:, direction * (PAD + 1) + text[pos]]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = np.clip(input_proj[:2] + hidden_proj[:2], 0, MAX_GATE)
            candidate = input_proj[2] + reset * hidden_proj[2]
            state = update * state + (1 - update) * candidate / (1 + abs(candidate))
            logits[pos] += network.outputs[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("segment_bytes", [1, 7, 128, segments.SEGMENT_BYTES, 10**6])
def test_segmented_scores_match_reference_forward_pass(model, network, segment_bytes):
    texts = [
        "a",
        f"{generate_text(1, 150, 'bb')} {generate_text(2, 90, 'cc')}",
        "é",
        "z" * 900,
        generate_text(3, 20),
    ]
    # Large recurrent weights make the start of a text affect the hidden state for the whole sequence.
    network.recurrent[2], network.inputs[0, :PAD], network.inputs[0, PAD + 1 : -1] = (
        20 * np.eye(3),
        5,
        5,
    )
    for gru in (model.network, network):
        pooled = segments.pooled_probabilities(
            gru, Ragged.of_bytes(pa.array(texts)), segment_bytes
        )
        assert pooled == approx(
            np.array([reference_forward_pass(gru, text.encode()) for text in texts]),
            abs=2e-5,
        )


def test_trained_network_rarely_recomputes_segments(model):
    text = np.frombuffer(generate_text(1, 20_000, "bb").encode(), np.uint8)[
        : 100 * segments.SEGMENT_BYTES
    ]
    assert (
        sum(
            len(lanes)
            for lanes, _ in segments._run_passes(
                model.network, text.reshape(100, -1).astype(int)
            )
        )
        <= 110
    )


def test_predict_breaks_ties_alphabetically(model):
    uniform_network = replace(
        model.network, outputs=model.network.outputs * 0, bias=model.network.bias * 0
    )
    (prediction,) = (
        LanguageModel(model.languages, uniform_network)
        .predict(pa.array(["bergung"]))
        .to_pylist()
    )
    assert prediction == {"lang_pred": "aa", "score": approx(1 / 3)}


def test_spelling_fit_matches_reference_trigram_counts(spark):
    def extract_trigrams(text: str) -> list[bytes]:
        data = f" {text.lower()} ".replace("\n", " ").encode()
        windows = (data[i : i + 3] for i in range(len(data) - 2))
        return [
            window
            for window in windows
            if any(byte > 127 or chr(byte).isalpha() for byte in window)
        ]

    rows = [(doc_id, generate_text(doc_id, 4, "bb"), "bb") for doc_id in range(39)] + [
        (None, "z" * 9000, "bb")
    ]
    other_rows = [
        (50, "kato", "aa"),
        (51, None, "cc"),
        (52, "zzz", None),
        (53, "zzz", "dd"),
    ]
    spelling = fit_spelling_model(
        with_conflicting_columns(documents(spark, rows + other_rows)),
        ["aa", "bb", "cc"],
        min_share=0.25,
    )
    doc_freq = Counter(
        trigram for _, text, _ in rows for trigram in set(extract_trigrams(text))
    )
    texts = [
        generate_text("new", 30, "bb"),
        f"1234 BERGUNG\n{generate_text(1, 5)}",
        "zzzz",
        "ö",
    ]
    expected = [
        np.mean([doc_freq[trigram] >= 10 for trigram in extract_trigrams(text)])
        for text in texts
    ]
    assert (
        spelling.fit(pa.array(texts), pa.array(["bb"] * 4)) == approx(expected)
        and 0 == expected[2] < expected[1]
    )
    assert spelling.fit(
        pa.array(["kato"] * 3 + [""]), pa.array(["aa", "cc", "dd", "aa"])
    ).tolist() == [1, 0, 0, 0]


def test_score_is_averaged_over_all_bytes(model):
    prefix = generate_text(1, 300, "aa")
    suffix = generate_text(2, 900, "cc")
    (prediction,) = model.predict(pa.array([f"{prefix} {suffix}"])).to_pylist()
    suffix_fraction = len(suffix.encode()) / len(f"{prefix} {suffix}".encode())
    assert prediction == {"lang_pred": "cc", "score": approx(suffix_fraction, abs=0.03)}


def test_handles_edge_case_rows(spark, labelled, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 + 3 😀"),
        *[(None, generate_text("new", 9, "bb"), "aa")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions_df = identify_languages(docs, model)
    results = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert model.languages == list(SYLLABLES) and predictions_df.columns == [
        *docs.columns,
        "lang_pred",
    ]
    assert [row for row in results if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 20)
    ]
    assert [row[:2] for row in results[-4:]] == [
        (8, "aa"),
        (20, "und"),
        (None, "bb"),
        (None, "bb"),
    ]
    assert all(0 <= score <= 1 for *_, score in results)
    spelling = fit_spelling_model(labelled, model.languages)
    confident_df = filter_by_language_confidence(
        docs, model, spelling, min_score=0.9, min_fit=0
    )
    assert collect_sorted_rows(confident_df, "doc_id") == [
        row[:1] for row in results if row[2] >= 0.9
    ]
    assert collect_sorted_rows(
        filter_by_language_confidence(docs, model, spelling, 0, min_fit=0.5), "doc_id"
    ) == [(8,), (None,), (None,)]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = fit_language_model(labelled.repartition(7), FAST_TRAINING_CONFIG)
    assert all(map(np.array_equal, retrained.network.weights, model.network.weights))


def test_stratified_sample_is_bounded_and_keeps_rare_language(spark):
    lang = F.when(F.col("id") < 5, "rare").otherwise("common")
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.md5(F.bin("id")).alias("text"),
        lang.alias("lang"),
    )
    sample = language_id._stratified_sample(
        docs, TrainingConfig(sample_rows=100)
    ).to_pydict()
    assert sample["lang"].count("rare") == 5 and 30 < len(sample["lang"]) <= 100


def test_crops_are_sampled_uniformly_across_text(spark):
    text = "".join(letter * 10_000 for letter in "abcdefghij")
    (crops,) = language_id._stratified_sample(
        documents(spark, [(1, text, "aa")]), FAST_TRAINING_CONFIG
    )["crops"].to_pylist()
    first_char_counts = Counter(crop[0] for crop in crops)
    assert len(crops) == FAST_TRAINING_CONFIG.steps * FAST_TRAINING_CONFIG.batch_size
    assert list(first_char_counts.values()) == approx([len(crops) / 10] * 10, 0.2)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "kato"), (2, "42")])
    empty_model = fit_language_model(docs)
    assert (
        collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language_confidence(
            docs, empty_model, fit_spelling_model(docs, []), 0.5, 0.5
        ),
        "doc_id",
    ) == [(1,)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = jobs.read_table(spark, sample_dir, "documents")
    true_labels = dict(collect_sorted_rows(docs, "doc_id", "lang"))
    held_out = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    corrupted_lang = F.when(F.col("doc_id").isin(held_out), "false").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predicted = dict(
        collect_sorted_rows(
            jobs.language_predictions(spark, str(tmp_path)).where("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert list(predicted) == held_out and set(predicted.values()) == set(
        true_labels.values()
    )
    assert (
        np.mean([predicted[doc_id] == true_labels[doc_id] for doc_id in held_out])
        > 0.97
    )
