"""Length-of-stay survival analysis and long-stay risk prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import frequent_patients
from wardlens.datasets.linkage import with_demographics
from wardlens.functions.dates import on_or_after, period_label
from wardlens.models.features import age_band
from wardlens.models.logistic import fit_logistic
from wardlens.settings import INPATIENT, StudySettings

LONG_STAY_DAYS = 7

ADMISSION_FEATURES = [
    "patient_class_booked",
    "admission_type",
    "admission_source",
    "tfc_name",
    "age_band",
]

# Regularisation strength. Rare levels keep their own coefficients, which this penalty shrinks towards 0.
RISK_PENALTY = 5.0


def stay_length_survival(cohort: DataFrame, settings: StudySettings) -> DataFrame:
    """Compute the Kaplan-Meier probability that an inpatient is still in hospital after each length of stay.

    Open stays are right-censored: they are at risk for their observed duration but do not count as discharges.
    """
    is_open = F.col("original_end_date").isNull()
    period_window = Window.partitionBy("period")
    at_risk = F.sum(F.col("discharges") + F.col("censored")).over(
        period_window.orderBy(F.desc("hosp_days_adms"))
    )
    survival = F.product(1 - F.col("discharges") / F.col("at_risk")).over(
        period_window.orderBy("hosp_days_adms")
    )
    return (
        cohort.where(F.col("patient_class") == INPATIENT)
        .groupBy(
            period_label("covid", settings.period_labels).alias("period"),
            "hosp_days_adms",
        )
        .agg(
            F.count_if(~is_open).alias("discharges"),
            F.count_if(is_open).alias("censored"),
        )
        .select(
            "period",
            "hosp_days_adms",
            at_risk.alias("at_risk"),
            "discharges",
            "censored",
        )
        .withColumn("still_in_hospital", survival)
    )


def long_stay_risk(
    stays: DataFrame, demographics: DataFrame, settings: StudySettings
) -> DataFrame:
    """Predict the ``risk`` of lasting over a week for each stay that starts on or after the cutoff.

    A logistic regression is trained on closed stays that started before the cutoff, using only features known
    on admission. ``long_stay`` is the observed label, and is null for open stays not yet over the threshold.
    """
    is_closed = F.col("original_end_date").isNotNull()
    is_after = on_or_after("start_date", settings.cutoff)
    long_stay = F.when(F.col("hosp_days_adms") > LONG_STAY_DAYS, True).when(
        is_closed, False
    )
    stays = with_demographics(stays, demographics, frequent_patients(stays))
    stays = stays.select("*", age_band(), long_stay.alias("long_stay"))

    training_df = stays.where(is_closed & ~is_after)
    model = fit_logistic(
        training_df, "long_stay", [], ADMISSION_FEATURES, penalty=RISK_PENALTY
    )
    smoothed_base_rate = training_df.agg(
        (F.count_if("long_stay") + 1) / (F.count("*") + 2)
    )
    risk = model.probability() if model else smoothed_base_rate.scalar()
    return stays.where(is_after).select("adms_id", "long_stay", risk.alias("risk"))
