"""From raw documents to a shuffled training mix, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result is written as
Parquet to the shared checkpoint directory and read back, which truncates lineage between stages. All but the last
stage preserve their input columns, regardless of name. Texts are never truncated, rows with a null or duplicate id
are evaluated by their text, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jobs import read_table
from wardlens.llm.language_id import fit_language_model, filter_by_language_confidence
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.mixing import mix_sources, compute_sampling_rates
from wardlens.llm.near_dedup import drop_near_duplicates
from wardlens.llm.spelling import fit_spelling_model
from wardlens.session import add_session_options, create_session_from_options
from wardlens.sources.scratch import materialize_and_clean_up

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Both thresholds are below 0.5 so that a text with long quotes in another language still passes.
MIN_LANGUAGE_SCORE = 0.4
MIN_SPELLING_FIT = 0.4


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language learned from the labelled documents.

    A document is dropped if its text is null or has no letters, if no language scores high enough, or if its spelling
    does not fit the predicted language (e.g. unknown scripts or junk). A null ``lang`` alone does not drop a document.
    """
    model = fit_language_model(docs)
    return filter_by_language_confidence(
        docs,
        model,
        fit_spelling_model(docs, model.languages),
        MIN_LANGUAGE_SCORE,
        MIN_SPELLING_FIT,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and recompute ``n_chars``.

    Documents whose remaining text is null, empty or only whitespace are dropped.
    """
    row_without_text = F.struct("*").withField("text", F.lit(""))
    cleaned_df = drop_repeated_lines(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return (
        cleaned_df.where(F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle so that each source's share is proportional to the square root of its size.

    Null counts as its own source. Each row is sampled independently, including duplicates and rows without text.
    Copies with equal keys are all kept, in unspecified order.
    """
    return mix_sources(docs, compute_sampling_rates(docs))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each checkpoint is deleted once the next one is written."""

    def run_stages(stages: list[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder in which to write the mix as Parquet",
    )
    add_session_options(parser)
    options = parser.parse_args(argv)
    with create_session_from_options(options) as spark:
        run(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
