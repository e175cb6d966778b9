"""Change in doses per hospital day: case-mix decomposition, adjusted rate ratios and bootstrap confidence intervals."""

from __future__ import annotations

import math
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import rate, relative_change
from wardlens.functions.columns import ColumnOrName, nested_literal
from wardlens.models.features import age_band, collect_summary
from wardlens.models.poisson import estimate_period_rate_ratio
from wardlens.operators.skew import repartition_for_fanout
from wardlens.sources.scratch import materialize
from wardlens.stats.counts import PERIODS

RESAMPLES = 1000

_TOTAL_COLUMNS = [
    f"{measure}_{period}" for period in PERIODS for measure in ("doses", "days")
]

# A Poisson(1) draw exceeds this value with probability below 1e-16.
_MAX_DRAWS = 17


def _period_totals(cohort: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group by ``keys``, count stays, and sum reported doses and hospital days for each period."""
    totals = [
        F.sum(F.when(in_period, F.col(source)).otherwise(0)).alias(
            f"{measure}_{period}"
        )
        for period, in_period in zip(PERIODS, (~F.col("covid"), F.col("covid")))
        for measure, source in (
            ("doses", "total_drugs_admin"),
            ("days", "hosp_days_adms"),
        )
    ]
    return cohort.groupBy(*keys).agg(F.count("*").alias("stays"), *totals)


def _dose_rate(period: str) -> Column:
    return rate(f"doses_{period}", f"days_{period}")


def case_mix_decomposition(cohort: DataFrame) -> DataFrame:
    """Decompose each patient class's rate change into specialty-mix and within-specialty effects (Kitagawa).

    If a specialty has no stays in one period, its rate is imputed from the other period.
    """
    class_window = Window.partitionBy("patient_class")
    rate_before, rate_after = (_dose_rate(period) for period in PERIODS)
    components = _period_totals(cohort, "patient_class", "tfc_name").select(
        "patient_class",
        "tfc_name",
        rate("days_before", F.sum("days_before").over(class_window)).alias(
            "share_before"
        ),
        rate("days_after", F.sum("days_after").over(class_window)).alias("share_after"),
        F.coalesce(rate_before, rate_after).alias("rate_before"),
        F.coalesce(rate_after, rate_before).alias("rate_after"),
    )

    def compute_effect(varying: str, fixed: str) -> Column:
        change = F.col(f"{varying}_after") - F.col(f"{varying}_before")
        return change * (F.col(f"{fixed}_before") + F.col(f"{fixed}_after")) / 2

    return components.dropna(subset=["share_before", "share_after"]).withColumns(
        {
            "mix_effect": compute_effect("share", "rate"),
            "rate_effect": compute_effect("rate", "share"),
        }
    )


def adjusted_rate_ratios(cohort: DataFrame) -> DataFrame:
    """Return the after/before rate ratio per patient class, both crude and adjusted for specialty and age band."""
    stays = cohort.where(F.col("total_drugs_admin") >= 0)
    strata = materialize(_period_totals(stays, "patient_class", "tfc_name", age_band()))
    by_class = pd.DataFrame(collect_summary(strata), columns=strata.columns).groupby(
        "patient_class"
    )
    adjusted_ratios = nested_literal(
        {name: estimate_period_rate_ratio(group) for name, group in by_class},
        "map<string,double>",
    )
    has_doses = (F.col("doses_before") > 0) & (F.col("doses_after") > 0)
    return (
        strata.groupBy("patient_class")
        .agg(*(F.sum(name).alias(name) for name in ("stays", *_TOTAL_COLUMNS)))
        .select(
            "patient_class",
            "stays",
            F.when(has_doses, _dose_rate("after") / _dose_rate("before")).alias(
                "crude_ratio"
            ),
            adjusted_ratios[F.col("patient_class")].alias("adjusted_ratio"),
        )
    )


def _poisson_weight(*keys: ColumnOrName) -> Column:
    """Draw a Poisson(1) weight from the hash of ``keys``, so the result is deterministic across task retries."""
    uniform = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53
    cdf = list(
        accumulate(1 / (math.e * math.factorial(count)) for count in range(_MAX_DRAWS))
    )
    weight = F.when(uniform < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], 1):
        weight = weight.when(uniform < threshold, count)
    return weight.otherwise(_MAX_DRAWS)


def bootstrap_change(
    cohort: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return the relative rate change per patient class, with a 95% confidence interval from resampling patients.

    Sampling with replacement would require all patients on one node. The Poisson bootstrap instead draws an
    independent weight per patient and resample, and the weighted sums are partially aggregated within each task.
    """
    patients = materialize(_period_totals(cohort, "patient_class", "project_id"))
    change = relative_change(_dose_rate("before"), _dose_rate("after"))
    confidence_limits = (
        repartition_for_fanout(patients, "project_id")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("drawn", _poisson_weight(F.lit(seed), "project_id", "resample"))
        .groupBy("patient_class", "resample")
        .agg(
            *(
                F.sum(F.col(name) * F.col("drawn")).alias(name)
                for name in _TOTAL_COLUMNS
            )
        )
        .groupBy("patient_class")
        .agg(F.percentile(change, [0.025, 0.975]).alias("limits"))
    )
    return (
        patients.groupBy("patient_class")
        .agg(
            F.count("*").alias("patients"),
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        )
        .join(confidence_limits, "patient_class")
        .select(
            "patient_class",
            "patients",
            change.alias("relative_change"),
            F.when(change.isNotNull(), F.col("limits")[0]).alias("ci_low"),
            F.when(change.isNotNull(), F.col("limits")[1]).alias("ci_high"),
        )
    )
