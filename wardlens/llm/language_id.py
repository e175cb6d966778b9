"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled rows, stratified by language. At inference time it classifies
every byte of every text on the executors, and document probabilities are mean-pooled over the bytes.

These probabilities only rank the known languages. The spelling model checks whether a text is in any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.documents import unwrap_with_results
from wardlens.llm.gru import ByteGru, build_padded_batch
from wardlens.llm.ragged import Ragged, lengths_to_offsets
from wardlens.llm.segments import pooled_probabilities
from wardlens.llm.spelling import SpellingModel
from wardlens.llm.tasks import map_texts, to_struct_array, sanitize_text
from wardlens.operators.joins import LookupTable

UNDETERMINED = "und"
LETTER = r"\p{L}"

_SAMPLE_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``sample_rows`` labelled rows.

    Each of the ``steps`` backpropagates through ``batch_size`` random text crops of up to ``crop_bytes`` bytes.
    """

    sample_rows: int = 4000
    units: int = 16
    steps: int = 300
    batch_size: int = 48
    crop_bytes: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text. Texts must not be null."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, LETTER))
        if self.languages and len(valid_rows):
            probabilities = pooled_probabilities(
                self.network, Ragged.of_bytes(texts.take(valid_rows))
            )
            labels[valid_rows], scores[valid_rows] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(labels),
            score=scores,
        )


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on rows with a ``lang`` and a letter in their text. If there are none, the model has no languages."""
    sample = _stratified_sample(documents, config).sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    )
    languages, row_counts = np.unique(np.asarray(sample["lang"]), return_counts=True)
    row_crops = sample["crops"].combine_chunks()
    crops = Ragged.of_bytes(row_crops.flatten())
    lang_offsets = lengths_to_offsets(np.asarray(row_crops.value_lengths()))[
        lengths_to_offsets(row_counts)
    ]
    rng = np.random.default_rng(config.seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample languages uniformly, truncating about a quarter of the crops so the model also learns short texts."""
        labels = rng.integers(len(languages), size=config.batch_size)
        indices = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
        lengths = np.minimum(
            rng.integers(1, 4 * config.crop_bytes, len(indices)), crops.lengths[indices]
        )
        starts = crops.starts[indices] + rng.integers(
            crops.lengths[indices] - lengths + 1
        )
        return build_padded_batch(crops.values, starts, lengths), labels

    network = ByteGru.untrained(config.units, len(languages), rng)
    network.train(
        sample_batch, config.steps if len(languages) else 0, config.learning_rate
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each row's most probable language as ``lang_pred`` and its probability as ``score``.

    Only the text is read, so duplicate rows and nulls in other columns have no effect, and there is no shuffle.
    The network runs bidirectionally over the full text, using about ten times its size in task memory. Ties are broken
    by language name. Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Existing ``lang_pred`` and ``score`` columns are overwritten. Empty input gives an empty result.
    """
    result = map_texts(model.predict, "lang_pred string, score double", "text")
    return unwrap_with_results(
        documents.select(F.struct("*").alias("document"), result.alias("result"))
    )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    spelling_model: SpellingModel,
    min_score: float,
    min_fit: float,
) -> DataFrame:
    """Keep rows with a language score of at least ``min_score`` and a spelling fit of at least ``min_fit``.

    Rows are returned unchanged. Texts that are null or have no letters are always dropped. If the model has no
    languages, that is the only filter applied.
    """
    if not model.languages:
        return documents.where(sanitize_text().rlike(LETTER))

    def meets_thresholds(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts).flatten()
        scores = scores.to_numpy()
        fit_scores = spelling_model.fit(texts, languages)
        return pa.array((scores > 0) & (scores >= min_score) & (fit_scores >= min_fit))

    return documents.where(map_texts(meets_thresholds, "boolean", "text"))


def _stratified_sample(documents: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample roughly the same number of rows per language, taking all rows of languages below the quota.

    ``draw`` is the row's sampling hash. Each row contributes its share of the training ``crops``, so full texts are
    never shuffled or collected.
    """
    labelled_df = documents.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
    )
    labelled_df = labelled_df.where(F.col("lang").isNotNull())
    lang_counts = LookupTable(labelled_df.groupBy("lang").count(), ["lang"])
    n_languages = max(lang_counts.table.count(), 1)
    row_quota = config.sample_rows / n_languages
    crop_quota = max(config.steps * config.batch_size / n_languages, 1)

    row_hash = F.pmod(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(_SAMPLE_HASH_RANGE)
    )
    expected_rank = F.col("draw") / float(_SAMPLE_HASH_RANGE) * F.col("count")
    sampled_df = lang_counts.join_to(labelled_df, "inner").withColumns(
        {"draw": row_hash, "bytes": F.col("text").cast("binary")}
    )
    # As a separate predicate, the letter regex would be pushed down and evaluated on every row.
    sampled_df = sampled_df.where(
        F.when(expected_rank < row_quota, F.col("text")).rlike(LETTER)
    )

    def extract_crop(index: Column) -> Column:
        start = F.pmod(
            F.xxhash64("draw", index),
            F.greatest(F.length("bytes") - config.crop_bytes + 1, F.lit(1)),
        )
        return F.col("bytes").substr(start.cast("int") + 1, F.lit(config.crop_bytes))

    crops = F.transform(
        F.sequence(F.lit(1), F.ceil(crop_quota / F.least("count", F.lit(row_quota)))),
        extract_crop,
    )
    crops_df = sampled_df.select(
        "lang", "draw", expected_rank.alias("rank"), crops.alias("crops")
    ).distinct()
    return crops_df.orderBy("rank", "lang", "draw").limit(config.sample_rows).toArrow()
