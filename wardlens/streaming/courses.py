"""Treatment courses, updated incrementally as doses arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import week_start
from wardlens.operators.intervals import merge_intervals
from wardlens.operators.joins import LookupTable
from wardlens.prescribing.treatment import PATIENT_DRUG, filter_identified_events
from wardlens.sources.clustering import date_cluster_key
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore
from wardlens.streaming.tables import KeyedTable
from wardlens.streaming.tracker import Tracker

MAX_DOSE_GAP = timedelta(hours=48)
REVIEW_AFTER = timedelta(hours=72)


class CourseTracker(Tracker):
    """Sessionizes doses of ``drugs`` into courses per patient and drug. A late dose may extend a course or merge two.

    Only courses are stored as state: new doses are merged into them as zero-length intervals. Each course is
    indexed in ``<name>_by_week`` under every week it spans, and a batch reads only the weeks within ``max_gap`` of
    its doses. This avoids scanning full patient histories, regardless of patient count or how late a dose arrives.
    """

    SCHEMA = (
        "project_id long, drug_code string, first_dose timestamp_ntz, last_dose timestamp_ntz, "
        "doses long, needs_review boolean"
    )

    def __init__(
        self,
        store: TableStore,
        name: str,
        drugs: DataFrame,
        max_gap: timedelta = MAX_DOSE_GAP,
        review_after: timedelta = REVIEW_AFTER,
    ) -> None:
        self.drugs = LookupTable(drugs.select("drug_code").distinct(), ["drug_code"])
        keys = [*PATIENT_DRUG, "first_dose"]
        self.courses = KeyedTable(store, name, self.SCHEMA, keys)
        weekly_schema = f"{self.SCHEMA}, week date"
        self.by_week = KeyedTable(
            store,
            f"{name}_by_week",
            weekly_schema,
            [*keys, "week"],
            date_cluster_key("week"),
        )
        self.max_gap = max_gap
        self.review_after = review_after

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.by_week.has(batch_id):
            return
        dose_time = F.col("start_datetime")
        course_cols = [
            dose_time.alias("first_dose"),
            dose_time.alias("last_dose"),
            F.lit(1).alias("doses"),
        ]
        doses = materialize(
            self.drugs.join_to(filter_identified_events(batch_df), "left_semi").select(
                *PATIENT_DRUG, *course_cols
            )
        )
        first_dose = F.col("first_dose")
        last_dose = F.col("last_dose")
        max_gap = F.lit(self.max_gap)
        lookup_keys = doses.select(
            *PATIENT_DRUG, _explode_weeks(first_dose - max_gap, last_dose + max_gap)
        ).distinct()
        existing_courses = materialize(
            self.by_week.matching(lookup_keys).select(doses.columns).distinct()
        )

        intervals = existing_courses.unionByName(doses)
        merged = merge_intervals(
            intervals,
            PATIENT_DRUG,
            "first_dose",
            "last_dose",
            {"doses": F.sum},
            self.max_gap,
        )
        courses = materialize(
            merged.withColumn(
                "needs_review", last_dose >= first_dose + F.lit(self.review_after)
            )
        )
        changed = courses.join(existing_courses, existing_courses.columns, "left_anti")
        superseded = existing_courses.join(courses, self.courses.keys, "left_anti")
        self.courses.upsert(changed, batch_id, removed=superseded)
        weeks = _explode_weeks(first_dose, last_dose)
        self.by_week.upsert(
            changed.select("*", weeks), batch_id, removed=superseded.select("*", weeks)
        )


def _explode_weeks(start: Column, end: Column) -> Column:
    return F.explode(
        F.sequence(week_start(start), week_start(end), F.expr("INTERVAL 7 DAYS"))
    ).alias("week")
