"""The study's DAG of DataFrames, from the raw extracts to the comparison tables."""

from __future__ import annotations

from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.datasets import admissions, linkage, medication, rates, theatre
from wardlens.operators.codebook import Codebook
from wardlens.operators.skew import HotKeys, add_salt
from wardlens.reports import cohort, comparisons, weekly
from wardlens.session import run_concurrently
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import ADMISSIONS, EPISODES, THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize
from wardlens.sources.validation import filter_valid_rows


class locked_cached_property(cached_property):
    """A thread-safe cached property that uses a lock to compute its value only once per instance."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


def _link_days_to_doses(
    days: DataFrame, doses: DataFrame, settings: StudySettings
) -> DataFrame:
    join_fn = (
        linkage.doses_and_empty_days
        if settings.count_empty_days
        else linkage.doses_in_stay
    )
    return join_fn(days, doses)


class _SharedDoseCounts:
    """Daily dose counts by class for studies that differ only in their stays. Shared days are joined to doses once."""

    def __init__(self, *studies: Study) -> None:
        self.studies = studies

    @locked_cached_property
    def by_study(self) -> dict[Study, DataFrame]:
        base = self.studies[0]
        weight_columns = [f"stays_{index}" for index in range(len(self.studies))]
        days = (
            study.days.withColumn("study", F.lit(index))
            for index, study in enumerate(self.studies)
        )
        counts = (
            F.count_if(F.col("study") == index).alias(name)
            for index, name in enumerate(weight_columns)
        )
        collapsed = linkage.collapse_equivalent_days(
            reduce(DataFrame.unionByName, days), base.dose_join_size, *counts
        )
        joined = _link_days_to_doses(collapsed.drop("stays"), base.doses, base.settings)
        totals = rates.aggregate_weighted_doses(
            joined, weight_columns, *rates.CLASS_DAY_KEY, THERAPEUTIC_CLASS
        )
        return dict(zip(self.studies, totals))


class Study:
    """The datasets of one study, each planned lazily on first access and reused downstream.

    Only the extracts that a dataset depends on are read. Nearly every dataset depends on the cleaned stays, so
    they are materialized once in shared scratch space. Properties named after a job hold that job's
    output; the others are intermediate datasets.

    Set ``sharing`` when computing many results to also materialize their common intermediates. Otherwise the
    intermediates remain in each query plan, where Spark prunes whatever a single result does not use.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: StudySettings = DEFAULT_SETTINGS,
        *,
        sharing: bool = False,
    ) -> None:
        self.extracts = Extracts(spark, data_dir)
        self.settings, self.sharing = settings, sharing
        self._has_saved_links = False
        self._joint_counts: _SharedDoseCounts | None = None

    def with_admissions(self, admissions_df: DataFrame) -> Study:
        """Return a copy of this study with different admissions, reusing the prepared doses."""
        study = Study(
            self.extracts.spark,
            self.extracts.folder.path,
            self.settings,
            sharing=self.sharing,
        )
        study.extracts.replace(ADMISSIONS, admissions_df)
        study.doses = self.doses
        return study

    def count_doses_with(self, other: Study) -> None:
        """Share a single join for daily dose counts with a study created by :meth:`with_admissions`."""
        self._joint_counts = other._joint_counts = _SharedDoseCounts(self, other)

    def prepare(self, *datasets: str) -> list[DataFrame]:
        """Return the named datasets, building their intermediate tables concurrently."""
        return run_concurrently(
            self.extracts.spark, lambda name: getattr(self, name), datasets
        )

    def use_saved(self, dataset: str, saved_df: DataFrame) -> None:
        """Use a saved copy of a dataset, and of the intermediates it contains, in all subsequent query plans."""
        setattr(self, dataset, saved_df)
        if dataset == "clean_admissions":
            self.stays = saved_df.select(admissions.CORE_COLUMNS)
            self.patient_day_spine = admissions.patient_day_spine(saved_df)
        elif dataset == "admission_administrations":
            self.doses_and_empty_days = saved_df
            self.stay_doses = saved_df.where(F.col(linkage.DOSE_TIME).isNotNull())
            self._has_saved_links = True

    # Cleaned extracts

    @locked_cached_property
    def clean_orders(self) -> DataFrame:
        return medication.clean_orders(
            self.extracts.orders, self.extracts.holidays, self.settings.drugs
        )

    @locked_cached_property
    def eligible_orders(self) -> DataFrame:
        return medication.eligible_orders(self.extracts.orders, self.settings.drugs)

    @locked_cached_property
    def clean_administrations(self) -> DataFrame:
        return medication.clean_administrations(
            self.extracts.doses, self.extracts.orders, self.settings.drugs
        )

    @locked_cached_property
    def medication_doses(self) -> DataFrame:
        """Doses with their drug classes, excluding non-drug items."""
        return medication.medication_doses(
            self.clean_administrations, self.settings.drugs
        )

    @locked_cached_property
    def doses(self) -> DataFrame:
        """Medication doses, salted for joins to tables with few rows per patient and date.

        Hot keys are detected before cleaning, so detection needs only two columns and no name matching.
        """
        valid_doses = filter_valid_rows(self.extracts.doses).withColumn(
            "date", F.to_date("start_datetime")
        )
        return add_salt(
            self.medication_doses, HotKeys.find(valid_doses, linkage.PATIENT_DAY_KEY)
        )

    @locked_cached_property
    def drug_codebook(self) -> Codebook:
        """Dictionary encoding of drug descriptions, used while shuffling orders and doses."""
        return Codebook(
            medication.build_drug_lookup(self.extracts.orders, self.settings.drugs)
        )

    @locked_cached_property
    def clean_theatre(self) -> DataFrame:
        return theatre.clean_theatre(self.extracts.theatre, self.extracts.holidays)

    @locked_cached_property
    def operations(self) -> DataFrame:
        """Theatre bookings for operations that were performed."""
        return theatre.operations(self.extracts.theatre)

    @locked_cached_property
    def demographics(self) -> DataFrame:
        return self.extracts.demographics

    @locked_cached_property
    def detailed_stays(self) -> DataFrame:
        """Cleaned stays with all columns, not yet materialized."""
        self.extracts.check([ADMISSIONS, EPISODES])
        return admissions.clean_stays(
            self.extracts.admissions, self.extracts.episodes, self.settings
        )

    @locked_cached_property
    def frequent_patients(self) -> HotKeys | None:
        """Hot keys to salt when joining stays by patient, detected concurrently with stay cleaning."""
        return admissions.frequent_patients(self.extracts.admissions)

    @locked_cached_property
    def clean_admissions(self) -> DataFrame:
        stays, hot_keys = self.prepare("detailed_stays", "frequent_patients")
        stays_with_counts = admissions.with_admission_count(
            stays, self.extracts.admissions, hot_keys
        )
        return stays_with_counts.withColumns(
            admissions.calendar_features(self.settings)
        )

    # Stays and hospital days

    @locked_cached_property
    def stays(self) -> DataFrame:
        """Cleaned stays without text columns, materialized once."""
        return materialize(self.detailed_stays.select(admissions.CORE_COLUMNS))

    @locked_cached_property
    def patient_day_spine(self) -> DataFrame:
        return admissions.patient_day_spine(materialize(self.detailed_stays))

    @locked_cached_property
    def linkable_stays(self) -> DataFrame:
        """Stays that occupy a bed, with low-volume specialties pooled."""
        return admissions.linkable_stays(self.stays, self.settings)

    @locked_cached_property
    def days(self) -> DataFrame:
        """One row per linkable stay and date."""
        return admissions.explode_hospital_days(self.linkable_stays)

    @locked_cached_property
    def paediatric_stays(self) -> DataFrame:
        """Linkable stays within the age limit, with sex and age."""
        return self.stays_with_activity if self.sharing else self._within_age_limit()

    def _within_age_limit(self) -> DataFrame:
        inputs = self.prepare("linkable_stays", "demographics", "frequent_patients")
        return linkage.paediatric_stays(*inputs, self.settings)

    # Events linked to stays

    @locked_cached_property
    def stays_with_activity(self) -> DataFrame:
        """Paediatric stays with their order and surgery totals."""
        days, orders, operations = self.prepare("days", "eligible_orders", "operations")
        stays = linkage.with_activity(
            self._within_age_limit(),
            linkage.aggregate_orders_per_stay(days, orders),
            linkage.aggregate_procedures_per_stay(days, operations),
        )
        return materialize(stays) if self.sharing else stays

    @locked_cached_property
    def admission_routes(self) -> DataFrame:
        """Each admission's problem, type and source, with rare categories pooled."""
        return linkage.admission_routes(
            self.paediatric_stays, self.extracts.admissions, self.settings
        )

    @locked_cached_property
    def admission_facts(self) -> DataFrame:
        return linkage.admission_facts(
            *self.prepare("stays_with_activity", "admission_routes")
        )

    @locked_cached_property
    def admission_theatre(self) -> DataFrame:
        return linkage.admission_theatre(*self.prepare("days", "operations"))

    @locked_cached_property
    def admission_day_orders(self) -> DataFrame:
        stays, codebook = self.prepare("stays_with_activity", "drug_codebook")
        return linkage.admission_day_orders(
            stays, self.eligible_orders, self.extracts.admissions, codebook
        )

    @locked_cached_property
    def admission_administrations(self) -> DataFrame:
        inputs = self.prepare(
            "linkable_stays",
            "medication_doses",
            "demographics",
            "frequent_patients",
            "drug_codebook",
        )
        return linkage.admission_administrations(*inputs, self.extracts.admissions)

    @locked_cached_property
    def dose_join_size(self) -> int:
        """Estimated input row count for the join between days and doses."""
        return self.extracts.doses.count() + self.days.count()

    @locked_cached_property
    def doses_to_pair(self) -> DataFrame:
        """Doses, salted and repartitioned for joining to each of the patient's stays on that date."""
        doses, days, row_count = self.prepare(
            "medication_doses", "days", "dose_join_size"
        )
        return linkage.repartition_by_day(linkage.salt_events(doses, days), row_count)

    @locked_cached_property
    def stay_doses(self) -> DataFrame:
        """One row per dose and stay that contains it."""
        return linkage.doses_in_stay(*self.prepare("days", "doses_to_pair"))

    @locked_cached_property
    def doses_and_empty_days(self) -> DataFrame:
        """Doses within stays, plus a placeholder row for each day without doses."""
        return linkage.doses_and_empty_days(*self.prepare("days", "doses_to_pair"))

    @locked_cached_property
    def doses_per_stay_day(self) -> DataFrame:
        """Dose counts for hospital days with at least one dose."""
        return linkage.doses_per_stay_day(*self.prepare("days", "doses"))

    # Daily rates

    @locked_cached_property
    def dose_rows(self) -> DataFrame:
        """Weighted input rows for the daily rates, with overlapping stays collapsed into shared rows.

        If the linked doses have been saved, each rate reads only the columns it needs from that table instead.
        """
        if self._has_saved_links:
            return self.single_dose_rows
        days, doses, row_count = self.prepare("days", "doses", "dose_join_size")
        return linkage.with_dose_counts(
            _link_days_to_doses(
                linkage.collapse_equivalent_days(days, row_count), doses, self.settings
            )
        )

    @property
    def single_dose_rows(self) -> DataFrame:
        """Like :attr:`dose_rows`, but with separate rows for each stay."""
        linked_doses = (
            self.doses_and_empty_days
            if self.settings.count_empty_days
            else self.stay_doses
        )
        return linkage.with_dose_counts(linked_doses.withColumn("stays", F.lit(1)))

    @locked_cached_property
    def patient_days(self) -> DataFrame:
        """Hospital day counts per date and patient class."""
        return materialize(rates.count_daily_patient_days(self.days))

    @locked_cached_property
    def daily_doses(self) -> DataFrame:
        """Counts of doses administered within stays, per date and patient class."""
        if self.sharing or self._has_saved_links:
            return self.daily_class_doses
        return rates.aggregate_doses(
            self.dose_rows.where(F.col(linkage.DOSE_TIME).isNotNull()),
            *rates.CLASS_DAY_KEY,
        )

    @locked_cached_property
    def daily_class_doses(self) -> DataFrame:
        """Dose counts per date, patient class and therapeutic class, with and without placeholder rows."""
        if self._joint_counts:
            return materialize(self._joint_counts.by_study[self])
        return materialize(
            rates.aggregate_doses(
                self.dose_rows, *rates.CLASS_DAY_KEY, THERAPEUTIC_CLASS
            )
        )

    @locked_cached_property
    def class_exposures(self) -> DataFrame:
        """Dose rows aggregated by stay, date and therapeutic class."""
        return rates.compute_exposures(self.dose_rows)

    @locked_cached_property
    def occupancy_by_specialty(self) -> DataFrame:
        return rates.occupancy_by_specialty(self.days, self.settings)

    @locked_cached_property
    def daily_operations(self) -> DataFrame:
        return rates.daily_operations(*self.prepare("days", "operations"))

    @locked_cached_property
    def daily_administration_rate(self) -> DataFrame:
        return rates.daily_administration_rate(
            *self.prepare("dose_rows", "patient_days")
        )

    @locked_cached_property
    def therapeutic_class_rate(self) -> DataFrame:
        return rates.therapeutic_class_rate(
            *self.prepare("daily_class_doses", "patient_days"), self.settings
        )

    @locked_cached_property
    def therapeutic_class_dot(self) -> DataFrame:
        return rates.therapeutic_class_dot(
            *self.prepare("class_exposures", "patient_days"), self.settings
        )

    @locked_cached_property
    def pharmaceutical_class_dot(self) -> DataFrame:
        return rates.pharmaceutical_class_dot(
            *self.prepare("dose_rows", "patient_days"), self.settings
        )

    # Cohort

    @locked_cached_property
    def cohort(self) -> DataFrame:
        """Cohort stays, for analyses that need neither orders nor surgery."""
        return cohort.select_cohort(self.paediatric_stays, self.settings)

    @locked_cached_property
    def cohort_with_activity(self) -> DataFrame:
        """Cohort stays with their order and surgery totals."""
        return cohort.select_cohort(self.stays_with_activity, self.settings)

    @locked_cached_property
    def study_cohort(self) -> DataFrame:
        return cohort.study_cohort(self.admission_facts, self.settings)

    @locked_cached_property
    def cohort_day_orders(self) -> DataFrame:
        stays = materialize(self.cohort_with_activity)
        days = linkage.admission_day_orders(
            stays, self.eligible_orders, self.extracts.admissions, self.drug_codebook
        )
        return days.select(cohort.DAY_ORDER_COLUMNS)

    @locked_cached_property
    def case_mix_measures(self) -> DataFrame:
        return cohort.case_mix_measures(self.study_cohort, self.settings)

    @locked_cached_property
    def weekly_day_case_activity(self) -> DataFrame:
        return weekly.weekly_day_case_activity(self.cohort_with_activity, self.settings)

    @locked_cached_property
    def weekly_inpatient_activity(self) -> DataFrame:
        return weekly.weekly_inpatient_activity(
            *self.prepare("cohort_with_activity", "daily_doses"), self.settings
        )

    # Comparison tables

    @locked_cached_property
    def weekly_activity_comparison(self) -> DataFrame:
        weekly_activity = self.prepare(
            "weekly_day_case_activity", "weekly_inpatient_activity"
        )
        return comparisons.weekly_activity_comparison(*weekly_activity, self.settings)

    @locked_cached_property
    def case_mix_comparison(self) -> DataFrame:
        return comparisons.case_mix_comparison(self.case_mix_measures, self.settings)

    @locked_cached_property
    def specialty_bed_day_comparison(self) -> DataFrame:
        return comparisons.specialty_bed_day_comparison(self.cohort, self.settings)

    @locked_cached_property
    def therapeutic_class_comparison(self) -> DataFrame:
        return comparisons.drug_class_comparison(
            self.therapeutic_class_rate, self.settings
        )
