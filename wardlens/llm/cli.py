"""Run a corpus job from the command line and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlens.llm import jobs
from wardlens.session import add_session_options, create_session_from_options

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.chat_perspectives,
        jobs.benchmark_overlaps,
        jobs.near_duplicates,
        jobs.source_mix,
        jobs.repeated_lines,
        jobs.token_counts,
        jobs.exact_duplicates,
        jobs.license_notices,
        jobs.language_predictions,
        jobs.byte_bpe_round_trip,
        jobs.token_alignment,
        jobs.conversation_prefixes,
    )
}


def run(spark: SparkSession, job_name: str, input_dir: str, output_dir: str) -> None:
    JOBS[job_name](spark, input_dir).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"  {name:23}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="wardlens.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="folder with the tables")
    parser.add_argument(
        "--output", required=True, help="new folder in which to write the result"
    )
    add_session_options(parser)
    options = parser.parse_args(argv)
    with create_session_from_options(options) as spark:
        run(spark, options.job, options.input, options.output)
