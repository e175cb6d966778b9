"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.catalog import JOB_GROUPS, JOBS
from wardlens.plans.release import MIN_PATIENTS
from wardlens.session import add_session_options, create_session_from_options
from wardlens.settings import DEFAULT_SETTINGS
from wardlens.sources.csv_files import write_csv
from wardlens.sources.store import TableStore
from wardlens.streaming.feeds import DEFAULT_FEED, FeedOptions

# Study settings exposed as CLI options, mapped to their parsers.
_SETTING_PARSERS = {
    "cutoff": date.fromisoformat,
    "window_start": date.fromisoformat,
    "window_end": date.fromisoformat,
    "max_age_years": float,
    "top_specialties": int,
    "min_level_rows": int,
}


def _format_job_list() -> str:
    lines = []
    for title, jobs in JOB_GROUPS.items():
        lines += [
            "",
            f"{title}:",
            *(
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="wardlens",
        description=__doc__,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="folder with the extracts")
    parser.add_argument("--output", help="folder in which to save tables")
    parser.add_argument("--csv", help="new folder in which to write the result as CSV")
    add_session_options(parser)

    study_group = parser.add_argument_group("study settings")
    for name, parse in _SETTING_PARSERS.items():
        option = f"--{name.replace('_', '-')}"
        study_group.add_argument(
            option,
            type=parse,
            default=getattr(DEFAULT_SETTINGS, name),
            help="default: %(default)s",
        )

    loading_group = parser.add_argument_group("loading and streams")
    loading_group.add_argument(
        "--add-row-position",
        action="store_true",
        help="number CSV rows that have no src_row",
    )
    loading_group.add_argument(
        "--single-line", action="store_true", help="no CSV field holds a line break"
    )
    loading_group.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FEED.files_per_batch
    )
    loading_group.add_argument(
        "--poll-interval", help="keep a stream running, for example '5 minutes'"
    )

    sharing_group = parser.add_argument_group("sharing")
    sharing_group.add_argument(
        "--min-patients",
        type=int,
        default=MIN_PATIENTS,
        help="who must share the traits released",
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job. With ``--output``, jobs that take no ``output_dir`` have their result saved by job name."""
    job = JOBS[options.job]
    available_kwargs = {
        "output_dir": options.output,
        "settings": replace(
            DEFAULT_SETTINGS,
            **{name: getattr(options, name) for name in _SETTING_PARSERS},
        ),
        "feed": FeedOptions(options.files_per_batch, options.poll_interval),
        "multiline": not options.single_line,
        "add_row_position": options.add_row_position,
        "min_patients": options.min_patients,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        options.input,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in job_params
        },
    )
    if options.output and "output_dir" not in job_params:
        result = TableStore(spark, options.output).save(options.job, result)
    if options.csv:
        write_csv(result, options.csv)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    with create_session_from_options(options) as spark:
        run(spark, options).show(50, truncate=40)
