"""One-to-one propensity score matching of post-cutoff stays to pre-cutoff stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import rate, sum_or_zero
from wardlens.models.weighting import PROPENSITY_CATEGORIES
from wardlens.operators.ordered import OrderedGroups, group_sum, running_sum
from wardlens.sources.scratch import materialize

# Matched stays differ by less than this many standard deviations of the log-odds (Austin, 2011).
CALIPER = 0.2

# A covariate whose standardised difference is below this threshold is conventionally considered balanced.
BALANCED_BELOW = 0.1

OUTCOMES = ("total_drugs_admin", "theatre_procedure_ever", "hosp_days_adms")

_Z_95 = 1.959963984540054


def match_stays(scored_df: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Match post-cutoff to pre-cutoff stays by propensity score within each patient class, without replacement.

    Greedy nearest-neighbour matching is sequential. Instead, the log-odds are split into bands one caliper
    wide, and within a band each stay in the smaller period is matched to the stay at the same quantile of the
    larger one. Matching depends only on ranks, so it runs in parallel without generating candidate pairs.
    Unmatched post-cutoff stays are returned with nulls in the ``*_before`` columns.
    """
    log_odds = F.log(F.col("propensity")) - F.log1p(-F.col("propensity"))
    stays = scored_df.select(
        "adms_id", "patient_class", "covid", "propensity", log_odds.alias("log_odds")
    )
    log_odds_stddev = stays.agg(F.round(F.stddev_pop("log_odds"), 6)).scalar()
    stays = stays.withColumn(
        "band",
        F.zeroifnull(F.floor(F.try_divide("log_odds", caliper * log_odds_stddev))),
    )

    band_keys = ["patient_class", "band"]
    is_after = F.col("covid")
    sort_keys = [F.round("log_odds", 9), F.xxhash64("adms_id"), "adms_id"]
    ranked = OrderedGroups.split(stays, band_keys, sort_keys).scan(
        rank_later=running_sum(is_after.cast("int")),
        rank_earlier=running_sum((~is_after).cast("int")),
        n_later=group_sum(is_after.cast("int")),
        n_earlier=group_sum((~is_after).cast("int")),
    )
    rank, group_size = (
        F.when(is_after, F.col(f"{x}_later")).otherwise(F.col(f"{x}_earlier"))
        for x in ("rank", "n")
    )
    num_slots = F.greatest("n_later", "n_earlier").cast("decimal(18,0)")
    slot = F.call_function(
        "div", (2 * rank - 1).cast("decimal(18,0)") * num_slots, 2 * group_size
    )

    def get_period_value(in_period: Column, name: str) -> Column:
        return F.max(F.when(in_period, F.col(name)))

    return (
        ranked.rows.groupBy(*band_keys, slot.alias("slot"))
        .agg(
            get_period_value(is_after, "adms_id").alias("adms_id_after"),
            get_period_value(~is_after, "adms_id").alias("adms_id_before"),
            get_period_value(is_after, "propensity").alias("propensity_after"),
            get_period_value(~is_after, "propensity").alias("propensity_before"),
        )
        .dropna(subset="adms_id_after")
        .drop("band", "slot")
    )


def _measurements() -> Column:
    def build_measurement(
        role: str, variable: str, value: Column, level: Column | None = None
    ) -> Column:
        level = F.lit(None).cast("string") if level is None else level
        fields = {
            "role": F.lit(role),
            "variable": F.lit(variable),
            "level": level,
            "value": value.cast("double"),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    categorical_cols = [
        name for name in PROPENSITY_CATEGORIES if name != "patient_class"
    ]
    return F.array(
        *(
            build_measurement("balance", name, F.col(name))
            for name in ("propensity", "age_years")
        ),
        *(
            build_measurement("balance", name, F.lit(1), F.col(name))
            for name in categorical_cols
        ),
        build_measurement(
            "outcome",
            "drug_admins_per_hosp_days",
            rate("total_drugs_admin", "hosp_days_adms"),
        ),
        *(build_measurement("outcome", name, F.col(name)) for name in OUTCOMES),
    )


def compare_matched_stays(scored_df: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Compare the matched stays of each patient class, returning one row per covariate level and per outcome.

    Rows whose ``role`` is ``balance`` show whether matching worked: ``std_difference`` should be near 0
    even where ``std_difference_unmatched`` is not. Rows whose role is ``outcome`` give the ``difference``
    in doses, surgery and length of stay after matching. The 95% confidence interval treats the two samples as
    independent, which is conservative. For categorical levels, the means are proportions of stays.
    """
    scored_df = materialize(scored_df)
    matched_id = F.explode(F.array("adms_id_before", "adms_id_after")).alias("adms_id")
    matched_df = materialize(
        match_stays(scored_df, caliper)
        .dropna()
        .select(matched_id, F.lit(True).alias("is_matched"))
    )
    stays = scored_df.join(matched_df, "adms_id", "left")

    is_after = F.col("covid")
    is_matched = F.col("is_matched")
    samples = {
        "before": ~is_after & is_matched,
        "after": is_after & is_matched,
        "all_before": ~is_after,
        "all_after": is_after,
    }
    sizes_df = stays.groupBy("patient_class").agg(
        *(
            F.count_if(in_sample).alias(f"n_{name}")
            for name, in_sample in samples.items()
        )
    )
    values = {
        name: F.when(in_sample, F.col("value")) for name, in_sample in samples.items()
    }
    group_keys = ["patient_class", "role", "variable", "level"]
    sums_df = (
        stays.select("patient_class", "covid", "is_matched", F.inline(_measurements()))
        .groupBy(*group_keys)
        .agg(
            *(
                sum_or_zero(value).alias(f"sum_{name}")
                for name, value in values.items()
            ),
            *(
                sum_or_zero(value * value).alias(f"squares_{name}")
                for name, value in values.items()
            ),
        )
    )

    mean = {name: rate(f"sum_{name}", f"n_{name}") for name in samples}
    variance = {
        name: F.abs(rate(f"squares_{name}", f"n_{name}") - mean[name] ** 2)
        for name in samples
    }
    pooled_stddev = F.sqrt((variance["all_before"] + variance["all_after"]) / 2)
    difference = mean["after"] - mean["before"]
    margin = _Z_95 * F.sqrt(rate(variance["before"] + variance["after"], "n_after"))
    is_balanced = F.abs(difference) <= BALANCED_BELOW * pooled_stddev
    return sums_df.join(sizes_df, "patient_class").select(
        *group_keys,
        F.col("n_after").alias("pairs"),
        rate("n_after", "n_all_after").alias("share_matched"),
        mean["before"].alias("mean_before"),
        mean["after"].alias("mean_after"),
        difference.alias("difference"),
        (difference - margin).alias("ci_low"),
        (difference + margin).alias("ci_high"),
        rate(difference, pooled_stddev).alias("std_difference"),
        rate(mean["all_after"] - mean["all_before"], pooled_stddev).alias(
            "std_difference_unmatched"
        ),
        F.when(F.col("role") == "balance", is_balanced).alias("balanced"),
    )
