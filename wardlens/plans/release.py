"""De-identify the study cohort for release to researchers outside the hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import month_start
from wardlens.operators.anonymity import k_anonymize
from wardlens.plans.study import Study
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.store import TableStore

MIN_PATIENTS = 5

# The study compares classes and periods, so those are never suppressed. The rest are suppressed in this order.
UNSUPPRESSED_COLUMNS = ["patient_class", "covid"]
SUPPRESSION_ORDER = ["month_start", "sex", "age_band", "tfc_name"]

# Inclusive lower bounds, in years, of age bands 1, 2 and 3.
AGE_BAND_STARTS = (1, 5, 12)

MEASURES = ["hosp_days_adms", "total_drugs_admin", "theatre_procedure_ever"]
RELEASE_COLUMNS = [
    "stage",
    *UNSUPPRESSED_COLUMNS,
    "tfc_name",
    "sex",
    "age_band",
    "month_start",
    *MEASURES,
]

RELEASE = "cohort_release"
RELEASE_AUDIT = "cohort_release_audit"


def assign_suppression_stages(cohort: DataFrame, min_patients: int) -> DataFrame:
    """Return the k-anonymized ``RELEASE_COLUMNS`` of each stay. Stays with a null ``stage`` must be withheld."""
    age_band = sum(
        (F.col("age_years") >= start).cast("int") for start in AGE_BAND_STARTS
    )
    stays = cohort.withColumns(
        {"age_band": age_band, "month_start": month_start("start_datetime_adms")}
    )
    stays = materialize(
        stays.select("project_id", *UNSUPPRESSED_COLUMNS, *SUPPRESSION_ORDER, *MEASURES)
    )
    return k_anonymize(
        stays, "project_id", UNSUPPRESSED_COLUMNS, SUPPRESSION_ORDER, min_patients
    ).select(RELEASE_COLUMNS)


def release_study_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    min_patients: int = MIN_PATIENTS,
) -> DataFrame:
    """Save a de-identified cohort in which at least ``min_patients`` patients share each stay's quasi-identifiers.

    If a stay's combination is too rare, its month is suppressed, then sex, age band and specialty; ``stage`` is the
    number suppressed. If that is not enough, the stay is withheld. The release overwrites ``cohort_release``, and the
    counts of released and withheld stays are saved as ``cohort_release_audit``, which must not be shared. Length of
    stay, doses and surgery are released unchanged, so k-anonymity does not hold against someone who knows them.
    """
    store = TableStore(spark, output_dir)
    with scratch_scope(spark, output_dir):
        stays = assign_suppression_stages(
            Study(spark, data_dir, settings).cohort_with_activity, min_patients
        )
        is_withheld = F.col("stage").isNull()
        # Rebalance and sort so that row order does not leak information about IDs and timestamps.
        release = (
            stays.where(~is_withheld)
            .hint("rebalance", *RELEASE_COLUMNS)
            .sortWithinPartitions(RELEASE_COLUMNS)
        )
        saved_df = store.save(RELEASE, release)
        counts = F.count("stage").alias("released_stays"), F.count_if(
            is_withheld
        ).alias("withheld_stays")
        store.save(
            RELEASE_AUDIT, stays.agg(F.lit(min_patients).alias("min_patients"), *counts)
        )
    return saved_df
