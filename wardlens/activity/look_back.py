"""Patient history features over a look-back window before each admission.

A range join of stays to earlier events would produce a row per pair. Instead, each event becomes two deltas: an
increment when it enters the look-back window on the next day, and a decrement when it expires. The history on any
date is then a running sum over one row per patient and date.

Events are shuffled by patient before being converted to deltas. Events for hot patient keys are pre-aggregated by
date and drug, so the work per patient is bounded by the number of dates and drugs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import explode_hospital_days, with_last_date
from wardlens.datasets.linkage import PATIENT_DAY_KEY
from wardlens.functions.dates import on_or_after
from wardlens.operators.joins import salted_join
from wardlens.operators.skew import count_duplicates
from wardlens.settings import StudySettings
from wardlens.sources.validation import filter_valid_rows

LOOK_BACK_DAYS = 90

COUNT_COLUMNS = [
    "prior_stays",
    "prior_operations",
    "prior_doses",
    "prior_drugs",
    "prior_hospital_days",
]

_STAY, _OPERATION, _BED_DAY, _DOSE, _DISCHARGE = range(5)

# An event occurs, enters the look-back window, then leaves it. Each value is the sign of that step's delta.
_HAPPENS, _ENTERS, _LEAVES = 0, 1, -1


def with_look_back_features(
    stays: DataFrame,
    operations: DataFrame,
    doses: DataFrame,
    legacy_stays: DataFrame,
    settings: StudySettings,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Compute each cleaned stay's ``days_since_discharge`` and ``COUNT_COLUMNS`` over the prior ``look_back_days``."""
    admissions = stays.select(
        "adms_id", "project_id", F.col("start_date").alias("date")
    )
    sources = {
        _STAY: admissions.select(PATIENT_DAY_KEY),
        _OPERATION: operations.select(PATIENT_DAY_KEY),
        _BED_DAY: explode_hospital_days(with_last_date(stays)).select(PATIENT_DAY_KEY),
        _DOSE: filter_valid_rows(doses).select(
            "project_id", F.to_date("start_datetime").alias("date"), "drug_code"
        ),
        _DISCHARGE: _get_valid_discharges(
            [stays.where(F.col("original_end_date").isNotNull()), legacy_stays]
        ),
    }
    event_dfs = (df.withColumn("kind", F.lit(kind)) for kind, df in sources.items())
    events = count_duplicates(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs),
        ["project_id"],
    )
    daily_deltas = _compute_count_deltas(events, look_back_days).groupBy(
        PATIENT_DAY_KEY
    )
    sum_exprs = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    daily_deltas = daily_deltas.agg(
        *sum_exprs,
        F.max("discharged").alias("discharged"),
        F.bool_or("admits").alias("admits"),
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("date")
    history = (
        daily_deltas.withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(cumulative_window))
                for name in COUNT_COLUMNS
            }
        )
        .withColumn(
            "days_since_discharge",
            F.datediff("date", F.max("discharged").over(cumulative_window)),
        )
        .withColumn("prior_hospital_days", F.col("prior_hospital_days").cast("int"))
        .where("admits")
    )
    return salted_join(admissions, history, PATIENT_DAY_KEY, "inner").select(
        "adms_id",
        "project_id",
        on_or_after("date", settings.cutoff).alias("covid"),
        *COUNT_COLUMNS,
        "days_since_discharge",
        (F.date_sub("date", look_back_days) >= F.lit(settings.go_live)).alias(
            "full_look_back"
        ),
    )


def _compute_count_deltas(events: DataFrame, look_back_days: int) -> DataFrame:
    """Convert events to count deltas: an increment on the following day and a decrement on expiry.

    Distinct drugs are counted once per run of doses, from the first dose's entry to the last dose's expiry. A run
    continues while consecutive dose dates are at most ``look_back_days`` apart.
    """
    kind = F.col("kind")
    copies = F.col("copies")
    step = F.col("step")
    drug_window = Window.partitionBy("project_id", "kind", "drug_code").orderBy("date")
    run_flags = {
        "opens_run": F.coalesce(
            F.datediff("date", F.lag("date").over(drug_window)) > look_back_days,
            F.lit(True),
        ),
        "closes_run": F.coalesce(
            F.datediff(F.lead("date").over(drug_window), "date") > look_back_days,
            F.lit(True),
        ),
    }
    steps = (
        F.when(kind == _STAY, F.lit([_HAPPENS, _ENTERS, _LEAVES]))
        .when(kind == _DISCHARGE, F.lit([_ENTERS]))
        .otherwise(F.lit([_ENTERS, _LEAVES]))
    )
    is_run_boundary = F.when(step == _ENTERS, F.col("opens_run")).otherwise(
        F.col("closes_run")
    )
    return (
        events.withColumns(run_flags)
        .withColumn("step", F.explode(steps))
        .select(
            "project_id",
            F.date_add(
                "date", F.when(step == _LEAVES, look_back_days + 1).otherwise(step)
            ).alias("date"),
            F.when(kind == _STAY, step * copies).alias("prior_stays"),
            F.when(kind == _OPERATION, step * copies).alias("prior_operations"),
            F.when(kind == _DOSE, step * copies).alias("prior_doses"),
            F.when(F.col("drug_code").isNotNull() & is_run_boundary, step).alias(
                "prior_drugs"
            ),
            F.when(kind == _BED_DAY, step).alias("prior_hospital_days"),
            F.when(kind == _DISCHARGE, F.col("date")).alias("discharged"),
            (step == _HAPPENS).alias("admits"),
        )
    )


def _get_valid_discharges(stay_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the patient and ``date`` of each discharge at or after its admission time."""
    interval_dfs = (
        df.select("project_id", "start_datetime", "end_datetime") for df in stay_dfs
    )
    discharges = filter_valid_rows(reduce(DataFrame.unionByName, interval_dfs)).where(
        F.col("end_datetime") >= F.col("start_datetime")
    )
    return discharges.select("project_id", F.to_date("end_datetime").alias("date"))
