"""Build the study's four before-and-after comparison tables and combine them into the report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import explode_hospital_days
from wardlens.functions.arithmetic import relative_change
from wardlens.functions.dates import on_or_after, week_start
from wardlens.functions.display import (
    format_percent,
    format_count_percent,
    format_long_date,
    format_median_iqr,
    format_with_thousands,
)
from wardlens.operators.categories import display_order, lump_rare
from wardlens.operators.reshape import combinations_table
from wardlens.operators.series import repeat_per_level
from wardlens.settings import DAY_CASE, INPATIENT, StudySettings
from wardlens.sources.scratch import materialize
from wardlens.stats.comparison import compare_periods, compare_series
from wardlens.stats.counts import CONTINUOUS, PERIODS

SERIES = ["patient_class", "variable"]

CASE_MIX_VARIABLES = (
    "age_years male hosp_days_adms admission_type admission_source drug_admins_per_hosp_days "
    "at_least_one_drug_admin theatre_procedure_ever"
).split()

TABLE_COLUMNS = (
    "patient_class variable level period kind n pct p25 median p75 test p_value".split()
)


def weekly_activity_comparison(
    day_cases: DataFrame, inpatients: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compare each weekly measure between periods for both patient classes, with one observation per week.

    A class with no data gets placeholder rows, so the output always has the same shape.
    """

    def unpivot_measures(weekly_df: DataFrame, patient_class: str) -> DataFrame:
        measure_columns = weekly_df.drop("week_start", "period").columns
        return (
            weekly_df.unpivot("week_start", measure_columns, "variable", "value")
            .unionByName(
                combinations_table(weekly_df.sparkSession, variable=measure_columns),
                allowMissingColumns=True,
            )
            .withColumn("patient_class", F.lit(patient_class))
        )

    observations = unpivot_measures(day_cases, DAY_CASE).unionByName(
        unpivot_measures(inpatients, INPATIENT)
    )
    return compare_series(
        observations,
        SERIES,
        "value",
        on_or_after("week_start", settings.cutoff),
        settings.period_labels,
    )


def case_mix_comparison(measures: DataFrame, settings: StudySettings) -> DataFrame:
    """Compare the case mix between periods, with one observation per stay."""
    is_post_period = F.col("period") == settings.period_labels[1]
    return compare_periods(
        measures,
        ["patient_class"],
        CASE_MIX_VARIABLES,
        is_post_period,
        settings.period_labels,
    )


def specialty_bed_day_comparison(
    cohort: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compare weekly bed days per specialty, zero-filling weeks in which only other specialties used beds."""
    group_keys = ["week_start", "patient_class"]
    bed_days = materialize(
        explode_hospital_days(cohort)
        .groupBy(
            week_start("date").alias("week_start"),
            "patient_class",
            F.col("tfc_name").alias("variable"),
        )
        .agg(F.count("*").alias("value"))
    )
    pooled = lump_rare(
        bed_days,
        "variable",
        settings.min_level_rows,
        weight="value",
        keep_missing=False,
    )
    zero_rows = repeat_per_level(
        bed_days.select(group_keys).distinct(),
        "week_start",
        pooled.select("variable").distinct(),
        step_days=7,
    ).withColumn("value", F.lit(0))
    observations = (
        pooled.unionByName(zero_rows)
        .groupBy(*group_keys, "variable")
        .agg(F.sum("value").alias("value"))
    )
    return compare_series(
        observations,
        SERIES,
        "value",
        on_or_after("week_start", settings.cutoff),
        settings.period_labels,
    )


def drug_class_comparison(daily_rates: DataFrame, settings: StudySettings) -> DataFrame:
    """Compare each drug class's daily rate between periods, with one observation per day."""
    observations = daily_rates.where(
        F.col("patient_class").isNotNull() & on_or_after("date", settings.window_start)
    )
    observations = observations.withColumnRenamed("drug_class", "variable")
    return compare_series(observations, SERIES, "rate", "covid", settings.period_labels)


def headline_changes(
    day_cases: DataFrame, inpatients: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compute the relative change in median weekly day cases and in median inpatient doses per bed day."""
    is_post_period = on_or_after("week_start", settings.cutoff)

    def compute_period_medians(
        weekly_df: DataFrame, patient_class: str, variable: str
    ) -> DataFrame:
        return weekly_df.agg(
            F.lit(patient_class).alias("patient_class"),
            F.lit(variable).alias("variable"),
            F.median(F.when(~is_post_period, F.col(variable))).alias("median_before"),
            F.median(F.when(is_post_period, F.col(variable))).alias("median_after"),
        )

    return (
        compute_period_medians(day_cases, DAY_CASE, "weekly_admissions")
        .unionByName(
            compute_period_medians(inpatients, INPATIENT, "drugs_per_bed_days")
        )
        .withColumn("relative_change", relative_change("median_before", "median_after"))
        .withColumn("change_size", F.abs("relative_change"))
    )


def combine_tables(tables: Sequence[DataFrame], settings: StudySettings) -> DataFrame:
    """Union the comparison tables, numbered from 1. Significance is not corrected for multiple testing."""
    numbered_tables = [
        table.withColumn("report_table", F.lit(number))
        for number, table in enumerate(tables, 1)
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), numbered_tables
    )
    return combined.select(
        "report_table",
        *TABLE_COLUMNS,
        (F.col("p_value") < settings.significance).alias("significant"),
    )


def restatement(original: DataFrame, restated: DataFrame) -> DataFrame:
    """Diff two reports, returning each row's original and restated statistics and whether significance changed."""

    def get_version_value(is_restated: bool, name: str) -> Column:
        return F.max(F.when(F.col("is_restated") == is_restated, F.col(name)))

    combined = original.withColumn("is_restated", F.lit(False)).unionByName(
        restated.withColumn("is_restated", F.lit(True))
    )
    status = (
        F.when(F.bool_and("is_restated"), "added")
        .when(F.bool_or("is_restated"), "both")
        .otherwise("removed")
    )
    stat_columns = [
        column
        for name in ("n", "pct", "median", "p_value")
        for column in (
            get_version_value(False, name).alias(f"{name}_original"),
            get_version_value(True, name).alias(name),
        )
    ]
    conclusion_changed = (
        get_version_value(False, "significant")
        != get_version_value(True, "significant")
    ).alias("conclusion_changed")
    return combined.groupBy("report_table", *SERIES, "level", "period").agg(
        status.alias("status"), *stat_columns, conclusion_changed
    )


def side_by_side(report: DataFrame, settings: StudySettings) -> DataFrame:
    """Pivot the report for display: one row per variable and level, one column per patient class and period."""
    cell_text = F.when(
        F.col("kind") == CONTINUOUS, format_median_iqr("median", "p25", "p75")
    ).otherwise(format_count_percent("n", "pct"))

    def build_pivot_columns(patient_class: str, prefix: str) -> list[Column]:
        in_class = F.col("patient_class") == patient_class
        is_pre_period, is_post_period = (
            in_class & (F.col("period") == label) for label in settings.period_labels
        )
        return [
            F.max(F.when(is_pre_period, F.col("cell"))).alias(f"{prefix}_before"),
            F.max(F.when(is_post_period, F.col("cell"))).alias(f"{prefix}_after"),
            F.max(F.when(in_class, F.col("p_value"))).alias(f"{prefix}_p"),
        ]

    group_keys = ["report_table", "variable", "level"]
    pivoted = (
        report.withColumn("cell", cell_text)
        .groupBy(*group_keys)
        .agg(
            *build_pivot_columns(DAY_CASE, "day_case"),
            *build_pivot_columns(INPATIENT, "inpatient"),
        )
    )
    display_window = Window.partitionBy("report_table").orderBy(
        *display_order("variable"), *display_order("level")
    )
    return pivoted.select(
        *group_keys,
        F.row_number().over(display_window).alias("position"),
        *pivoted.columns[len(group_keys) :],
    )


def key_figures(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Format the cohort totals and headline changes as a ``text`` column for use in a written report."""
    count_columns = totals.drop("patient_class", "last_admission_date").columns
    formatted_columns = {name: format_with_thousands(name) for name in count_columns}
    formatted_columns["last_admission_date"] = format_long_date("last_admission_date")
    change = F.col("relative_change")
    direction = F.when(change < 0, "down ").when(change >= 0, "up ")
    medians = (format_with_thousands(f"median_{period}", 1) for period in PERIODS)
    change_text = F.concat(
        direction,
        format_percent("change_size"),
        F.format_string(", from %s to %s", *medians),
    )
    headlines = changes.select(
        "patient_class", F.col("variable").alias("figure"), change_text.alias("text")
    )
    return (
        totals.withColumns(formatted_columns)
        .unpivot("patient_class", None, "figure", "text")
        .unionByName(headlines)
    )
