"""Before-and-after statistics on the raw extracts, per order mode, service or drug."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import elapsed_time, on_or_after
from wardlens.operators.skew import repartition_for_fanout
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import ORDER_MODE
from wardlens.sources.scratch import materialize
from wardlens.sources.validation import filter_valid_rows
from wardlens.stats.categorical import chi_square, describe_levels, fisher_exact
from wardlens.stats.continuous import QUARTILES, compare_values
from wardlens.stats.counts import count_by_period, unpivot_periods, reaggregate_counts

ADMISSION_CATEGORIES = ["admission_type", "admission_source"]


def _filter_dated_rows(df: DataFrame) -> DataFrame:
    return filter_valid_rows(df, ["start_datetime"])


def _starts_on_or_after_cutoff(settings: StudySettings) -> Column:
    return on_or_after("start_datetime", settings.cutoff)


def summary_continuous(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize reported doses and order duration in hours, per order mode and period.

    Quartiles are exact and cover all raw orders with a start time. Missing values are counted
    separately.
    """
    measures = _filter_dated_rows(Extracts(spark, data_dir).orders).select(
        F.col(ORDER_MODE).alias("stratum"),
        "start_datetime",
        F.col("admins_this_period").cast("double"),
        elapsed_time("start_datetime", "end_datetime", "hour").alias("order_hours"),
    )
    keys = ["stratum", "variable"]
    values = measures.unpivot(["stratum", "start_datetime"], None, "variable", "value")
    summary = compare_values(
        materialize(
            count_by_period(
                values, [*keys, "value"], _starts_on_or_after_cutoff(settings)
            )
        ),
        keys,
    )
    observed = unpivot_periods(summary, settings.period_labels).where(
        F.col("n_total") > 0
    )
    return observed.select(*keys, "period", "n", "n_missing", *QUARTILES)


def summary_categorical(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize admission type, admission source and patient sex, per service and period.

    Covers all raw admissions with a start time. Percentages of type, source and male sex exclude missing
    values from the denominator.
    """
    extracts = Extracts(spark, data_dir)
    is_post_cutoff = _starts_on_or_after_cutoff(settings)
    keys = ["stratum", "variable"]
    admissions = _filter_dated_rows(extracts.admissions).withColumnRenamed(
        "hospital_service", "stratum"
    )
    levels = admissions.unpivot(
        ["stratum", "start_datetime"], ADMISSION_CATEGORIES, "variable", "level"
    )
    # Pre-aggregate per patient so that frequently admitted patients do not skew the join.
    sex_counts = (
        count_by_period(admissions, ["stratum", "project_id"], is_post_cutoff)
        .join(extracts.demographics, "project_id", "left")
        .withColumns(
            {"variable": F.lit("male"), "level": (F.col("sex") == "M").cast("string")}
        )
    )
    counts = count_by_period(levels, [*keys, "level"], is_post_cutoff).unionByName(
        reaggregate_counts(sex_counts, [*keys, "level"])
    )
    summary = describe_levels(counts, keys, is_flag=F.col("variable") == "male")
    return unpivot_periods(summary, settings.period_labels).select(
        *keys, "level", "period", "n", "n_total", "n_missing", "pct"
    )


def rank_sum_test(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each drug's order durations before and after the cutoff with a rank-sum test.

    A rank test is used because durations are far from normally distributed. Small samples without ties get an
    exact p-value; others use the normal approximation with tie and continuity corrections.
    """
    orders = filter_valid_rows(
        Extracts(spark, data_dir).orders,
        ["drug_code", "start_datetime", "end_datetime"],
    )
    duration = elapsed_time("start_datetime", "end_datetime", "second").alias("value")
    counts = count_by_period(
        orders, ["drug_code", duration], _starts_on_or_after_cutoff(settings)
    )
    return compare_values(materialize(counts), ["drug_code"]).select(
        "drug_code",
        F.col("before.n").alias("n1"),
        F.col("after.n").alias("n2"),
        "statistic",
        "method",
        "p_value",
    )


def chi_square_test(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each service's admission types and sources before and after the cutoff with a chi-square test.

    Covers all raw admissions with a start time. ``low_expected`` flags where the approximation may be unreliable.
    """
    admissions = _filter_dated_rows(Extracts(spark, data_dir).admissions)
    levels = admissions.unpivot(
        ["hospital_service", "start_datetime"],
        ADMISSION_CATEGORIES,
        "variable",
        "level",
    )
    keys = ["hospital_service", "variable"]
    return chi_square(
        count_by_period(levels, [*keys, "level"], _starts_on_or_after_cutoff(settings)),
        keys,
    ).drop("cells")


def fisher_exact_test(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each drug's proportion of unused orders before and after the cutoff.

    An order is unused if it reports zero doses. Fisher's exact test is used because many drugs have few orders.
    """
    orders = filter_valid_rows(
        Extracts(spark, data_dir).orders,
        ["drug_code", "start_datetime", "admins_this_period"],
    )
    is_unused = F.col("admins_this_period") == 0
    is_post_cutoff = _starts_on_or_after_cutoff(settings)
    cells = {
        "unused_before": is_unused & ~is_post_cutoff,
        "used_before": ~is_unused & ~is_post_cutoff,
        "unused_after": is_unused & is_post_cutoff,
        "used_after": ~is_unused & is_post_cutoff,
    }
    contingency_tables = orders.groupBy("drug_code").agg(
        *(F.count_if(condition).alias(name) for name, condition in cells.items())
    )
    return fisher_exact(
        repartition_for_fanout(contingency_tables, "drug_code"), F.array(*cells)
    )
