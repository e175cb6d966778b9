"""Trend analysis: cutoff sensitivity, interrupted time series and counterfactual admission forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.activity.history import BASELINE_YEARS, comparable_stays
from wardlens.functions.arithmetic import relative_change
from wardlens.functions.dates import week_start
from wardlens.operators.reshape import cross_join_values
from wardlens.operators.series import calendar
from wardlens.settings import PATIENT_CLASSES, StudySettings
from wardlens.stats.continuous import compare_values
from wardlens.stats.counts import count_by_period

# Estimates smaller than this in magnitude are treated as floating-point error and reported as 0.
EPSILON = 1e-9

# The forecast starts this long before the cutoff so that it can be validated on unaffected weeks.
HOLDOUT = timedelta(weeks=9)

# Pseudo-count of stays with no seasonal effect, used to shrink each month's seasonal factor towards 1.
SEASON_PRIOR_STAYS = 500


def cutoff_sensitivity(cohort: DataFrame) -> DataFrame:
    """Compare each class's weekly admissions before and after each candidate cutoff (every week but the first).

    Only the weekly counts are replicated per cutoff, so the cost of that step does not grow with the number of stays.
    """
    weekly_df = cohort.groupBy(
        "patient_class", week_start("start_datetime_adms").alias("week")
    ).agg(F.count("*").cast("double").alias("value"))
    all_weeks = F.sort_array(
        F.collect_list("week").over(Window.partitionBy("patient_class"))
    )
    candidates_df = weekly_df.withColumn("weeks", all_weeks).withColumn(
        "cutoff", F.explode(F.slice("weeks", 2, F.size("weeks")))
    )
    keys = ["patient_class", "cutoff"]
    counts_df = count_by_period(
        candidates_df, [*keys, "value"], F.col("week") >= F.col("cutoff")
    )
    return compare_values(counts_df, keys, bounded=True).select(
        *keys,
        F.col("before.n").alias("weeks_before"),
        F.col("after.n").alias("weeks_after"),
        F.col("before.median").alias("median_before"),
        F.col("after.median").alias("median_after"),
        relative_change("before.median", "after.median").alias("relative_change"),
        "statistic",
        "p_value",
    )


def interrupted_time_series(rates: DataFrame, settings: StudySettings) -> DataFrame:
    """Fit a segmented least-squares regression to each class's daily rate, with level and slope changes at the cutoff.

    This is equivalent to fitting a separate line on each side, so all series are fitted with grouped aggregates.
    Time is measured in days from the cutoff. A series needs at least two dates on each side.
    """
    series_keys = ["patient_class", "drug_class"]
    is_after = F.col("t") >= 0
    segment_window = Window.partitionBy(*series_keys, is_after)
    fitted_df = (
        rates.dropna(subset=["patient_class", "rate"])
        .where(F.col("date").between(settings.window_start, settings.last_whole_day))
        .withColumn("t", F.datediff("date", F.lit(settings.cutoff)))
        .withColumns(
            {
                "level": F.regr_intercept("rate", "t").over(segment_window),
                "slope": F.regr_slope("rate", "t").over(segment_window),
            }
        )
    )

    def get_coefficient(name: str, in_segment: Column) -> Column:
        return F.max(F.when(in_segment, F.col(name)))

    estimates = {
        "intercept": get_coefficient("level", ~is_after),
        "trend": get_coefficient("slope", ~is_after),
        "level_change": get_coefficient("level", is_after)
        - get_coefficient("level", ~is_after),
        "trend_change": get_coefficient("slope", is_after)
        - get_coefficient("slope", ~is_after),
        "rmse": F.sqrt(
            F.avg((F.col("rate") - F.col("level") - F.col("slope") * F.col("t")) ** 2)
        ),
    }
    can_fit = F.least(F.count_if(~is_after), F.count_if(is_after)) >= 2
    return fitted_df.groupBy(*series_keys).agg(
        F.count("*").alias("n_days"),
        *(
            F.when(can_fit, F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)).alias(
                name
            )
            for name, value in estimates.items()
        ),
    )


def forecast_admissions(
    admissions: DataFrame,
    legacy_admissions: DataFrame,
    settings: StudySettings,
    years: Sequence[int] = BASELINE_YEARS,
) -> DataFrame:
    """Return observed daily admissions per class, the counterfactual forecast and the shortfall.

    The forecast is a weekday level multiplied by a monthly seasonal factor. The factors are estimated from
    the complete ``years`` of the legacy record system. The levels are estimated from seasonally adjusted
    counts in the study window before the forecast origin, so no later data leaks into the forecast.
    """
    stays = comparable_stays(admissions).unionByName(
        comparable_stays(legacy_admissions)
    )
    daily_df = stays.groupBy("patient_class", F.col("start_date").alias("date")).agg(
        F.count("*").alias("observed")
    )
    date_spine = calendar(
        stays.sparkSession, "date", date(min(years), 1, 1), settings.last_whole_day
    )

    day = F.col("date")
    observed = F.col("observed")
    forecast_origin = settings.cutoff - HOLDOUT
    baseline_count = F.when(
        F.year(day).isin(*years) & (day < forecast_origin), observed
    )
    in_training = (day >= settings.window_start) & (day < forecast_origin)
    class_window = Window.partitionBy("patient_class")
    month_window = Window.partitionBy("patient_class", F.month(day))
    weekday_window = Window.partitionBy("patient_class", F.weekday(day))

    nonseasonal_total = F.zeroifnull(
        F.avg(baseline_count).over(class_window)
    ) * F.count(baseline_count).over(month_window)
    month_total = F.zeroifnull(F.sum(baseline_count).over(month_window))
    weekday_level = F.try_divide(
        F.sum(F.when(in_training, observed)).over(weekday_window),
        F.sum(F.when(in_training, F.col("season"))).over(weekday_window),
    )
    return (
        cross_join_values(date_spine, patient_class=PATIENT_CLASSES)
        .join(daily_df, ["patient_class", "date"], "left")
        .fillna({"observed": 0})
        .withColumn(
            "season",
            (month_total + SEASON_PRIOR_STAYS)
            / (nonseasonal_total + SEASON_PRIOR_STAYS),
        )
        .withColumn("expected", F.zeroifnull(weekday_level) * F.col("season"))
        .where(day >= forecast_origin)
        .select(
            "patient_class",
            "date",
            "observed",
            "expected",
            (F.col("expected") - observed).alias("shortfall"),
        )
    )
