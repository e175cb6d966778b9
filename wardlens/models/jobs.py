"""Job entry points that each fit one model directly from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.datasets.admissions import select_admission_details
from wardlens.models import (
    dose_change,
    drug_names,
    drug_profiles,
    matching,
    stay_length,
    trends,
    weighting,
)
from wardlens.plans.study import Study
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts
from wardlens.sources.scratch import materialize


def case_mix_decomposition(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose the change in doses per day into a specialty-mix effect and a within-specialty rate effect.

    Within a patient class, the two effects summed over all specialties equal the total change.
    """
    return dose_change.case_mix_decomposition(
        Study(spark, data_dir, settings).cohort_with_activity
    )


def adjusted_dose_rate_ratios(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the after/before dose rate ratio, adjusted for case mix.

    A Poisson model per patient class controls for specialty and age band. The crude ratio is included for
    comparison.
    """
    return dose_change.adjusted_rate_ratios(
        Study(spark, data_dir, settings).cohort_with_activity
    )


def bootstrap_dose_change(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap a confidence interval for the change in doses per hospital day.

    A few patients have many stays, which are not independent, so the 95% interval resamples patients
    rather than stays.
    """
    return dose_change.bootstrap_change(
        Study(spark, data_dir, settings).cohort_with_activity
    )


def case_mix_raking(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute raking weights that match the earlier period's case mix to the later period's.

    The weighted earlier stays match the later marginal counts by patient class, age band and specialty, so
    averages are comparable across periods.
    """
    return weighting.case_mix_raking(Study(spark, data_dir, settings).cohort)


def period_propensity_scores(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each cohort stay's propensity score: its probability of belonging to the later period.

    A ridge logistic model uses age, sex, class, specialty and route of admission. ``overlap_weight``
    balances the periods on all of these covariates.
    """
    return weighting.propensity_scores(Study(spark, data_dir, settings).study_cohort)


def matched_stay_pairs(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each later stay with its propensity-matched earlier stay, if any, for downstream outcome analyses."""
    scored = weighting.with_propensity(Study(spark, data_dir, settings).study_cohort)
    return matching.match_stays(
        materialize(scored.select("adms_id", "patient_class", "covid", "propensity"))
    )


def matched_cohort_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the two periods after propensity score matching.

    ``balance`` rows report covariate balance between the matched stays, and ``outcome`` rows report
    differences in doses, surgery and length of stay.
    """
    return matching.compare_matched_stays(
        weighting.with_propensity(Study(spark, data_dir, settings).study_cohort)
    )


def cutoff_sensitivity(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether the cut-off date coincides with the change point in admissions.

    Every week is evaluated as a candidate cut-off, with the before and after medians and a rank-sum test.
    """
    return trends.cutoff_sensitivity(Study(spark, data_dir, settings).cohort)


def interrupted_time_series(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit an interrupted time series model to each drug class's usage.

    Unlike a comparison of medians, this separates a step at the cut-off from a pre-existing trend.
    ``level_change`` is the step and ``trend_change`` is the change in slope per day.
    """
    return trends.interrupted_time_series(
        Study(spark, data_dir, settings).therapeutic_class_rate, settings
    )


def expected_admissions_forecast(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast expected admissions and estimate the shortfall against them.

    The forecast starts nine weeks before the cut-off, so its error can be validated on unaffected weeks before
    relying on ``shortfall``.
    """
    extracts = Extracts(spark, data_dir)
    return trends.forecast_admissions(
        extracts.admissions, extracts.legacy_admissions, settings
    )


def stay_length_survival(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate inpatient time to discharge in each period.

    Recent stays are more often still open (right-censored), which would bias their lengths downward, so the
    curve is a Kaplan-Meier estimate.
    """
    return stay_length.stay_length_survival(
        Study(spark, data_dir, settings).cohort, settings
    )


def long_stay_risk(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each admission's risk of a stay longer than one week.

    The model is trained on the earlier period and scores the later one, with the observed outcome beside each ``risk``.
    """
    study = Study(spark, data_dir, settings)
    stays, demographics = study.prepare("stays", "demographics")
    enriched_stays = stays.join(
        select_admission_details(study.extracts.admissions), "adms_id"
    )
    return stay_length.long_stay_risk(enriched_stays, demographics, settings)


def drug_class_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a therapeutic class for every drug name.

    The prediction is used to impute a missing class. A mismatch with the recorded class flags the record
    for review.
    """
    return drug_names.drug_class_from_name(Extracts(spark, data_dir).orders)


def drug_profile_clusters(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster stays into typical treatment patterns.

    Stays with doses are clustered by their share of doses in each therapeutic class. Comparing cluster sizes by
    ``covid`` shows which patterns became more common.
    """
    profiles = drug_profiles.build_drug_profiles(
        Study(spark, data_dir, settings).stay_doses, settings
    )
    return drug_profiles.cluster_profiles(profiles)
