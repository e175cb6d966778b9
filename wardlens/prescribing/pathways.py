"""Treatment pathways: the sequence of drug class regimens within a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.admissions import explode_hospital_days
from wardlens.datasets.linkage import (
    DOSE_TIME,
    PATIENT_DAY_KEY,
    doses_in_stay,
    salt_events,
)
from wardlens.settings import OTHER_LEVEL
from wardlens.sources.schemas import PHARMACEUTICAL_CLASS, THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize

TOGETHER, THEN = " + ", " > "

_STRATUM = ["patient_class", "covid"]
_STAY = ["adms_id", "project_id", *_STRATUM]


def stay_pathways(
    stays: DataFrame, doses: DataFrame, therapeutic_class: str
) -> DataFrame:
    """Return the ``pathway`` and ``treated_days`` count for each stay treated with the therapeutic class.

    A regimen is the sorted set of pharmaceutical classes on one date. A pathway lists regimens in date order, without
    consecutive duplicates. Doses are aggregated by date first, so each collected array is bounded by length of stay.
    """
    days = explode_hospital_days(stays)
    drug_class = F.coalesce(PHARMACEUTICAL_CLASS, F.lit(OTHER_LEVEL)).alias(
        "drug_class"
    )
    class_doses = doses.where(F.col(THERAPEUTIC_CLASS) == therapeutic_class).select(
        *PATIENT_DAY_KEY, DOSE_TIME, drug_class
    )
    daily = doses_in_stay(
        days, salt_events(materialize(class_doses.distinct()), days)
    ).groupBy(*_STAY, "date")
    daily = daily.agg(
        F.array_join(F.sort_array(F.collect_set("drug_class")), TOGETHER).alias(
            "regimen"
        )
    )
    sorted_regimens = F.sort_array(F.collect_list(F.struct("date", "regimen")))[
        "regimen"
    ].alias("regimens")
    regimen_changes = F.filter(
        "regimens",
        lambda regimen, index: ~regimen.eqNullSafe(F.get("regimens", index - 1)),
    )
    output_columns = {
        "pathway": F.array_join(regimen_changes, THEN),
        "treated_days": F.size("regimens"),
    }
    return (
        daily.groupBy(*_STAY)
        .agg(sorted_regimens)
        .withColumns(output_columns)
        .drop("regimens")
    )


def treatment_pathways(
    stays: DataFrame, doses: DataFrame, therapeutic_class: str
) -> DataFrame:
    """Compute stays, patients, treated days and ``share`` of treated stays per patient class, period and pathway."""
    counts = stay_pathways(stays, doses, therapeutic_class).groupBy(
        *_STRATUM, "pathway"
    )
    counts = materialize(
        counts.agg(
            F.count("*").alias("stays"),
            F.count_distinct("project_id").alias("patients"),
            F.sum("treated_days").alias("treated_days"),
        )
    )
    # Safe to broadcast: two patient classes and two periods give at most four rows.
    totals = F.broadcast(
        counts.groupBy(*_STRATUM).agg(F.sum("stays").alias("treated_stays"))
    )
    share = (F.col("stays") / F.col("treated_stays")).alias("share")
    return counts.join(totals, _STRATUM).select(*counts.columns, share)
