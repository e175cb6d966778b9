"""Test the jobs against their SQL definitions and on empty tables."""

from __future__ import annotations

import inspect
from pathlib import Path

import duckdb
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, uses_python_udf
from tests.support import assert_same_table, frame
from wardlens.definitions import definition, has_sql_definition
from wardlens.llm import jobs
from wardlens.llm.cli import JOBS, run

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name, schema in TABLE_SCHEMAS.items():
        frame(spark, schema, []).write.parquet(
            str(corpus_dir / f"{table_name}.parquet")
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(spark, sample_dir, job):
    conn = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{Path(sample_dir, table_name)}.parquet'"
        )
    assert_same_table(
        JOBS[job](spark, sample_dir).toArrow(),
        conn.sql(definition(job)).to_arrow_table(),
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_input_and_has_docstring(spark, empty_corpus, job):
    assert JOBS[job](spark, empty_corpus).collect() == [] and inspect.getdoc(JOBS[job])


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.chat_perspectives, jobs.source_mix]
)
def test_native_jobs_avoid_python_udfs_and_support_column_pruning(
    spark, sample_dir, job
):
    result_df = job(spark, sample_dir)
    assert not uses_python_udf(result_df)
    assert (
        {result_df.select(column).toArrow().num_rows for column in result_df.columns}
        == {result_df.count()}
        != {0}
    )


def test_cli_writes_parquet_output(spark, sample_dir, tmp_path):
    run(spark, "license_notices", sample_dir, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "doc_id",
        "licenses",
        "notices",
    ]
