"""Raking and propensity score weights that balance the case mix between the two periods."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.models.features import age_band, collect_summary
from wardlens.models.logistic import fit_logistic
from wardlens.operators.joins import join_null_safe
from wardlens.operators.reshape import constant_table
from wardlens.stats.counts import count_by_period

RAKING_VARIABLES = ["patient_class", "age_band", "tfc_name"]
RAKING_TOLERANCE = 1e-10
MAX_RAKING_SWEEPS = 200

PROPENSITY_CATEGORIES = [
    "patient_class",
    "tfc_name",
    "admission_type",
    "admission_source",
    "sex",
]


def rake(df: DataFrame, variables: Sequence[str], is_after_col: str) -> DataFrame:
    """Return the pre-cutoff rows with a ``weight`` that matches their marginal counts to the post-cutoff rows.

    Rows with the same values for all variables share a weight, so iterative proportional fitting runs on one count
    per combination. The variables must have low cardinality, as the cells are collected to the driver and broadcast.
    """
    counts_df = count_by_period(df, variables, is_after_col)
    cells = pd.DataFrame(
        collect_summary(counts_df), columns=counts_df.columns, dtype=object
    )
    codes = [pd.factorize(cells[name], use_na_sentinel=False)[0] for name in variables]
    cells["weight"] = _proportional_fit(
        codes, cells["n_before"].to_numpy(float), cells["n_after"].to_numpy(float)
    )

    schema = counts_df.select(*variables, F.lit(1.0).alias("weight")).schema
    weights_df = constant_table(
        df.sparkSession, schema.toDDL(), cells[schema.names].itertuples(index=False)
    )
    return join_null_safe(
        df.where(~F.col(is_after_col)), F.broadcast(weights_df), variables
    )


def _proportional_fit(
    codes: list[np.ndarray], sample: np.ndarray, target: np.ndarray
) -> np.ndarray:
    weights = (sample > 0).astype(float)
    for _ in range(MAX_RAKING_SWEEPS):
        previous_weights = weights
        for level_codes in codes:
            totals = np.bincount(level_codes, sample * weights)
            target_totals = np.bincount(level_codes, target)
            weights = (
                weights
                * np.divide(
                    target_totals, totals, out=np.ones(len(totals)), where=totals > 0
                )[level_codes]
            )
        if np.abs(weights - previous_weights).max(initial=0) <= RAKING_TOLERANCE:
            break
    return weights


def case_mix_raking(cohort: DataFrame) -> DataFrame:
    """Weight the pre-cutoff stays to the post-cutoff mix of patient class, age band and specialty."""
    stays = cohort.select("adms_id", "patient_class", age_band(), "tfc_name", "covid")
    return rake(stays, RAKING_VARIABLES, "covid").drop("covid")


def with_propensity(cohort: DataFrame) -> DataFrame:
    """Add ``propensity``, each stay's probability of being post-cutoff, or null if there is only one period."""
    stays = cohort.withColumn("age_decades", F.col("age_years") / 10)
    model = fit_logistic(stays, "covid", ["age_decades"], PROPENSITY_CATEGORIES)
    propensity = model.probability() if model else F.lit(None).cast("double")
    return stays.withColumn("propensity", propensity).drop("age_decades")


def propensity_scores(cohort: DataFrame) -> DataFrame:
    """Return propensity scores and overlap weights (Li et al., 2018), which emphasise stays typical of both periods."""
    weight = F.when(F.col("covid"), 1 - F.col("propensity")).otherwise(
        F.col("propensity")
    )
    return with_propensity(cohort).select(
        "adms_id", "covid", "propensity", weight.alias("overlap_weight")
    )
