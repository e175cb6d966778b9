"""Registry of jobs by name. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wardlens.activity import jobs as activity
from wardlens.amendments import jobs as amendments
from wardlens.datasets import jobs as datasets
from wardlens.models import jobs as models
from wardlens.plans.build import build_study_datasets
from wardlens.plans.release import release_study_cohort
from wardlens.plans.report import (
    merge_summaries,
    report_labels,
    restate_study_results,
    study_report,
)
from wardlens.prescribing import jobs as prescribing
from wardlens.quality import jobs as quality
from wardlens.reports import jobs as reports
from wardlens.sources.csv_files import ingest_csv_extracts
from wardlens.sources.csv_lines import parse_admission_csv
from wardlens.stats import jobs as stats
from wardlens.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> list[Job]:
    functions = (
        value
        for name, value in vars(module).items()
        if inspect.isfunction(value) and name[0] != "_"
    )
    return [
        function for function in functions if function.__module__ == module.__name__
    ]


JOB_GROUPS: dict[str, list[Job]] = {
    "Loading": [ingest_csv_extracts, parse_admission_csv],
    "Whole study": [
        build_study_datasets,
        study_report,
        report_labels,
        merge_summaries,
        restate_study_results,
    ],
    "Sharing": [release_study_cohort],
    "Datasets": _discover_jobs(datasets),
    "Cohort, series and comparison tables": _discover_jobs(reports),
    "Summaries and tests": _discover_jobs(stats),
    "Data quality": _discover_jobs(quality),
    "Hospital activity": _discover_jobs(activity),
    "Prescribing": _discover_jobs(prescribing),
    "Amendments": _discover_jobs(amendments),
    "Streams": _discover_jobs(streaming),
    "Models": _discover_jobs(models),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
