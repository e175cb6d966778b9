"""Usage metrics by drug and drug class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.linkage import STAY_DAY_KEY
from wardlens.datasets.rates import CLASS_PREFIXES, THERAPY_DAYS_RATE_SCALE
from wardlens.functions.arithmetic import rate
from wardlens.functions.dates import month_start
from wardlens.operators.categories import top_k_with_ties
from wardlens.operators.joins import join_null_safe
from wardlens.operators.reshape import combinations_table, assign_unique_column_names
from wardlens.operators.series import complete_dates, rolling_mean
from wardlens.settings import DrugRules
from wardlens.sources.schemas import THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize
from wardlens.sources.validation import filter_valid_rows

TOP_DRUGS = 20

# A theta sketch retains 2^13 hashes: it is exact up to that many patients and within about 1% beyond.
SKETCH_BITS = 13


def top_drugs(doses: DataFrame, k: int = TOP_DRUGS) -> DataFrame:
    """Return each month's top ``k`` drugs by dose count, including ties, with patient counts and share of doses."""
    monthly_counts = materialize(
        filter_valid_rows(doses, ["start_datetime"])
        .groupBy(month_start("start_datetime").alias("month_start"), "drug_code")
        .agg(
            F.count("*").alias("doses"),
            F.count_distinct("project_id").alias("patients"),
        )
    )
    totals = monthly_counts.groupBy("month_start").agg(
        F.sum("doses").alias("all_doses")
    )
    return (
        top_k_with_ties(monthly_counts, k, "doses", ["month_start"], rank="drug_rank")
        .join(totals, "month_start")
        .select(
            *monthly_counts.columns,
            rate("doses", "all_doses").alias("share"),
            "drug_rank",
        )
    )


def daily_doses_per_drug(doses: DataFrame, window_size: int) -> DataFrame:
    """Count each drug's doses on every date from its first dose to its last, and add a centred rolling mean."""
    daily_counts = (
        filter_valid_rows(doses, ["drug_code", "start_datetime"])
        .groupBy("drug_code", F.to_date("start_datetime").alias("date"))
        .agg(F.count("*").alias("doses"))
    )
    gap_filled = complete_dates(daily_counts, ["drug_code"], "date", ["doses"])
    return gap_filled.withColumn(
        "roll_mean", rolling_mean("doses", ["drug_code"], "date", window_size)
    )


def approx_distinct_patients(
    doses: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count doses and estimate distinct patients per drug and month; a null drug or month marks a total.

    Sketches are built once and merged for the totals. A merged theta sketch depends only on the set of
    patients, so estimates are unaffected by duplicates or row order.
    """
    patient_estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    # cube() emits no grand total for empty input, so supply a zero row as a fallback.
    empty_total = combinations_table(doses.sparkSession, doses=[0], patients=[0])
    return (
        filter_valid_rows(doses, ["project_id", "drug_code", "start_datetime"])
        .groupBy("drug_code", month_start("start_datetime").alias("month_start"))
        .agg(
            F.count("*").alias("doses"),
            F.theta_sketch_agg("project_id", sketch_bits).alias("sketch"),
        )
        .cube("drug_code", "month_start")
        .agg(F.sum("doses").alias("doses"), patient_estimate.alias("patients"))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("drug_code", "month_start")
        .agg(F.max("doses").alias("doses"), F.max("patients").alias("patients"))
    )


def class_column_names(orders: DataFrame) -> DataFrame:
    """Map each drug class in the orders to its wide-table column name and label."""
    class_counts = (
        orders.select(
            [
                F.col(class_column).alias(prefix)
                for class_column, prefix in CLASS_PREFIXES.items()
            ]
        )
        .unpivot([], None, "prefix", "class_name")
        .where(F.col("class_name").isNotNull())
        .groupBy("prefix", "class_name")
        .agg(F.count("*").alias("n_orders"))
    )
    column_mapping = assign_unique_column_names(
        class_counts, F.col("prefix"), "class_name"
    )
    return column_mapping.select(
        "prefix", "class_name", "column_name", "label", "n_orders"
    )


def antimicrobial_use(
    days: DataFrame, stay_doses: DataFrame, rules: DrugRules
) -> DataFrame:
    """Compute monthly days on any antimicrobial per 1000 patient-days; ``agent_days`` counts each drug separately."""
    group_columns = ["patient_class", "tfc_name"]
    month = month_start("date").alias("month_start")
    exposure = (
        stay_doses.where(F.col(THERAPEUTIC_CLASS) == rules.antimicrobial_class)
        .groupBy(*STAY_DAY_KEY, *group_columns)
        .agg(F.count_distinct(F.struct("drug_code")).alias("agents"))
        .groupBy(month, *group_columns)
        .agg(F.count("*").alias("days_of_therapy"), F.sum("agents").alias("agent_days"))
    )
    occupancy = days.groupBy(month, *group_columns).agg(
        F.count("*").alias("patient_days")
    )
    return (
        join_null_safe(occupancy, exposure, ["month_start", *group_columns])
        .fillna(0, ["days_of_therapy", "agent_days"])
        .withColumn(
            "rate", rate("days_of_therapy", "patient_days", THERAPY_DAYS_RATE_SCALE)
        )
    )
