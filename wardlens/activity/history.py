"""Combine and compare admissions from the legacy and current record systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import rate
from wardlens.functions.dates import iso_year, week_start
from wardlens.operators.reshape import cross_join_values
from wardlens.operators.series import calendar
from wardlens.settings import DAY_CASE, INPATIENT, PATIENT_CLASSES, StudySettings
from wardlens.sources.validation import filter_valid_rows

# Years with complete data in the legacy record system.
BASELINE_YEARS = (2016, 2017, 2018)

MEASURES = {"start_date": "admissions", "end_date": "discharges"}


def union_admissions(admissions: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union current and legacy admissions, adding a ``source`` column and filling missing columns with nulls."""
    current = admissions.select(F.lit("current").alias("source"), "*")
    return current.unionByName(
        legacy.withColumn("source", F.lit("legacy")), allowMissingColumns=True
    )


def _with_dates(stays: DataFrame) -> DataFrame:
    return stays.withColumns(
        {
            "start_date": F.to_date("start_datetime"),
            "end_date": F.to_date("end_datetime"),
        }
    )


def unpivot_stay_dates(admissions: DataFrame) -> DataFrame:
    """Unpivot each admission into a start date row and an end date row. The end date is null for open stays."""
    stays = _with_dates(filter_valid_rows(admissions)).withColumnRenamed(
        "src_row", "adms_id"
    )
    detail_cols = ["project_id", "hospital_service"]
    unpivoted_df = stays.unpivot(
        ["adms_id", *detail_cols], list(MEASURES), "type", "date"
    )
    return unpivoted_df.select("adms_id", "type", "date", *detail_cols)


def comparable_stays(admissions: DataFrame) -> DataFrame:
    """Deduplicate stays and derive their dates and patient class, using only cleaning rules valid for both systems."""
    stays = _with_dates(
        filter_valid_rows(admissions)
        .select("project_id", "start_datetime", "end_datetime")
        .distinct()
    )
    return stays.where(
        F.coalesce("end_date", "start_date") >= F.col("start_date")
    ).select(
        F.when(F.col("end_date") == F.col("start_date"), DAY_CASE)
        .otherwise(INPATIENT)
        .alias("patient_class"),
        *MEASURES,
    )


def compute_seasonal_baseline(
    admissions: DataFrame,
    legacy: DataFrame,
    settings: StudySettings,
    years: Sequence[int] = BASELINE_YEARS,
) -> DataFrame:
    """Compare each study week's admissions and discharges with the mean for that ISO week in the baseline years."""
    group_cols = ["measure", "patient_class"]

    def extract_events(df: DataFrame) -> DataFrame:
        return (
            comparable_stays(df)
            .withColumnsRenamed(MEASURES)
            .unpivot("patient_class", None, "measure", "date")
        )

    observed_by_week = extract_events(admissions).groupBy(
        *group_cols, week_start("date").alias("week_start")
    )
    baseline_events = extract_events(legacy).where(iso_year("date").isin(*years))
    baseline_by_week = baseline_events.groupBy(
        *group_cols, F.weekofyear("date").alias("iso_week")
    )
    weeks = calendar(
        admissions.sparkSession,
        "week_start",
        settings.first_monday,
        settings.last_whole_day,
        step_days=7,
    )
    return (
        cross_join_values(
            weeks, measure=MEASURES.values(), patient_class=PATIENT_CLASSES
        )
        .withColumn("iso_week", F.weekofyear("week_start"))
        .join(
            observed_by_week.agg(F.count("*").alias("n")),
            [*group_cols, "week_start"],
            "left",
        )
        .join(
            baseline_by_week.agg((F.count("*") / len(years)).alias("baseline")),
            [*group_cols, "iso_week"],
            "left",
        )
        .fillna(0)
        .select(
            *group_cols,
            "week_start",
            "iso_week",
            "n",
            "baseline",
            rate("n", "baseline").alias("ratio"),
        )
    )
