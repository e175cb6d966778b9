"""Running dose counts, per therapeutic class and per stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.linkage import PATIENT_DAY_KEY
from wardlens.operators.intervals import explode_days
from wardlens.operators.joins import LookupTable, join_null_safe, left_join_days
from wardlens.operators.skew import count_duplicates, salt_hot_keys
from wardlens.sources.clustering import (
    date_cluster_key,
    cluster_by_bucket,
    filter_matching_buckets,
)
from wardlens.sources.schemas import DOSES, SCHEMAS, THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore
from wardlens.sources.validation import filter_valid_rows
from wardlens.streaming.tables import BatchTable, KeyedTable
from wardlens.streaming.tracker import Tracker


class ClassDoseTracker(Tracker):
    """Counts distinct doses per date and therapeutic class. A dose counts towards every class of its drug.

    Duplicates can arrive arbitrarily late, so deduplication needs the full dose history. Storing it in a table
    keeps that state off the executors, and a batch of any size is deduplicated in tasks of bounded size.
    """

    def __init__(self, store: TableStore, name: str, drug_orders: DataFrame) -> None:
        schema = "date date, drug_class string, doses long"
        self.counts = KeyedTable(
            store, name, schema, ["date", "drug_class"], date_cluster_key("date")
        )
        self.doses_seen = BatchTable(
            store,
            f"{name}_doses_seen",
            SCHEMAS[DOSES],
            date_cluster_key("start_datetime"),
        )
        classes = drug_orders.select(
            "drug_code", F.col(THERAPEUTIC_CLASS).alias("drug_class")
        )
        self.classes = LookupTable(classes.distinct(), ["drug_code"])

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.doses_seen.has(batch_id):
            return
        dose_time = F.col("start_datetime")
        valid_doses = filter_valid_rows(batch_df)
        distinct_doses = count_duplicates(valid_doses, batch_df.columns).select(
            batch_df.columns
        )
        new_doses = materialize(
            join_null_safe(
                distinct_doses,
                self.doses_seen.read(near=valid_doses),
                batch_df.columns,
                "left_anti",
            )
        )
        increments = self.classes.join_to(new_doses).select(
            F.to_date(dose_time).alias("date"),
            "drug_class",
            F.lit(1).alias("doses"),
            F.lit(True).alias("is_new"),
        )
        totals = (
            increments.unionByName(
                self.counts.read(near=increments), allowMissingColumns=True
            )
            .groupBy(*self.counts.keys)
            .agg(
                F.sum("doses").alias("doses"), F.bool_or("is_new").alias("has_changed")
            )
        )
        self.counts.upsert(totals.where("has_changed"), batch_id)
        self.doses_seen.append(new_doses, batch_id)


class StayDoseTracker(Tracker):
    """Aggregates doses per stay and writes unmatched doses to a separate table.

    Each row stores its dose ``dates`` so that a late dose does not double-count a date. A batch reads only the
    stays active on its dates, and the totals of stays ``admitted`` on the same dates as those stays. This avoids
    scanning full patient histories, regardless of patient count.
    """

    SCHEMA = (
        "adms_id long, doses long, dosed_days long, first_dose timestamp_ntz, last_dose timestamp_ntz, "
        "dates array<date>, admitted timestamp_ntz"
    )

    def __init__(self, store: TableStore, name: str, stays: DataFrame) -> None:
        self.totals = KeyedTable(
            store, name, self.SCHEMA, ["adms_id"], date_cluster_key("admitted")
        )
        self.unlinked = BatchTable(store, f"{name}_unlinked_doses", SCHEMAS[DOSES])
        intervals = stays.withColumnsRenamed(
            {"start_datetime": "admitted", "end_datetime": "discharged"}
        )
        intervals = intervals.select("adms_id", "project_id", "admitted", "discharged")
        stay_days = explode_days(
            intervals, F.to_date("admitted"), F.to_date("discharged")
        )
        self.stay_days = materialize(
            cluster_by_bucket(stay_days, date_cluster_key("date"))
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            return
        doses = batch_df.withColumn("date", F.to_date("start_datetime"))
        stay_dates = filter_matching_buckets(
            self.stay_days, doses, date_cluster_key("date")
        )
        in_stay = F.col("start_datetime").between(
            F.col("admitted"), F.col("discharged")
        )
        joined = left_join_days(
            salt_hot_keys(doses, PATIENT_DAY_KEY, against=stay_dates),
            stay_dates,
            PATIENT_DAY_KEY,
            in_stay,
        )
        joined = materialize(joined.select("adms_id", "admitted", *batch_df.columns))
        self.unlinked.append(
            joined.where(F.col("adms_id").isNull()).select(batch_df.columns), batch_id
        )
        self.totals.upsert(
            self._new_totals(joined.where(F.col("adms_id").isNotNull())), batch_id
        )

    def _new_totals(self, linked_doses: DataFrame) -> DataFrame:
        batch_totals = linked_doses.groupBy("adms_id", "admitted").agg(
            F.count("*").alias("doses"),
            F.min("start_datetime").alias("first_dose"),
            F.max("start_datetime").alias("last_dose"),
            F.collect_set(F.to_date("start_datetime")).alias("dates"),
        )
        existing_totals = self.totals.matching(
            linked_doses.select("adms_id", "admitted").distinct()
        )
        return (
            batch_totals.unionByName(existing_totals.drop("dosed_days"))
            .groupBy("adms_id", "admitted")
            .agg(
                F.sum("doses").alias("doses"),
                F.min("first_dose").alias("first_dose"),
                F.max("last_dose").alias("last_dose"),
                F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"),
            )
            .withColumn("dosed_days", F.size("dates").cast("long"))
        )
