"""Time from an order to its first dose, updated incrementally from the order and dose streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import elapsed_time
from wardlens.operators.intervals import explode_days
from wardlens.operators.ordered import join_as_of
from wardlens.prescribing.treatment import PATIENT_DRUG, filter_identified_events
from wardlens.settings import INPATIENT_MODE
from wardlens.sources.clustering import date_cluster_key
from wardlens.sources.schemas import ORDER_MODE
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore
from wardlens.streaming.tables import BatchTable, KeyedTable
from wardlens.streaming.tracker import Tracker

MAX_WAIT = timedelta(hours=24)

_PATIENT_DRUG_SCHEMA = "project_id long, drug_code string"


def union_orders_and_doses(orders: DataFrame, doses: DataFrame) -> DataFrame:
    """Union inpatient orders and doses into one stream, so that a single checkpoint tracks both source offsets."""
    inpatient_orders = filter_identified_events(orders).where(
        F.col(ORDER_MODE) == INPATIENT_MODE
    )
    order_events = inpatient_orders.select(
        *PATIENT_DRUG, F.col("start_datetime").alias("order_start")
    )
    dose_events = filter_identified_events(doses).select(
        *PATIENT_DRUG, F.col("start_datetime").alias("dose_time")
    )
    return order_events.unionByName(dose_events, allowMissingColumns=True)


def _filter_matching_history(
    history: BatchTable, time_col: str, events: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return history rows that match an event's patient and drug and fall within its ``start`` to ``end`` dates."""
    lookup_keys = (
        explode_days(events, F.to_date(start), F.to_date(end))
        .select(*PATIENT_DRUG, "date")
        .distinct()
    )
    candidates = history.read(
        near=lookup_keys.withColumnRenamed("date", time_col)
    ).withColumn("date", F.to_date(time_col))
    return candidates.join(lookup_keys, lookup_keys.columns, "left_semi").select(
        *PATIENT_DRUG, time_col
    )


class FirstDoseTracker(Tracker):
    """Matches each order to the first dose that follows it, regardless of which record arrives first."""

    def __init__(
        self, store: TableStore, name: str, max_wait: timedelta = MAX_WAIT
    ) -> None:
        schema = f"{_PATIENT_DRUG_SCHEMA}, order_start timestamp_ntz, first_dose timestamp_ntz, wait_minutes double"
        self.waits = KeyedTable(
            store,
            name,
            schema,
            [*PATIENT_DRUG, "order_start"],
            date_cluster_key("order_start"),
        )
        dose_schema = f"{_PATIENT_DRUG_SCHEMA}, dose_time timestamp_ntz"
        self.doses_seen = BatchTable(
            store, f"{name}_doses_seen", dose_schema, date_cluster_key("dose_time")
        )
        self.max_wait = max_wait

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df.distinct())
        new_orders = events.select(*PATIENT_DRUG, "order_start").dropna()
        new_doses = events.select(*PATIENT_DRUG, "dose_time").dropna()
        if not self.waits.has(batch_id):
            self.waits.upsert(self._new_waits(new_orders, new_doses), batch_id)
        self.doses_seen.append(new_doses, batch_id)

    def _new_waits(self, new_orders: DataFrame, new_doses: DataFrame) -> DataFrame:
        order_start = F.col("order_start")
        dose_time = F.col("dose_time")
        max_wait = F.lit(self.max_wait)
        affected_orders = _filter_matching_history(
            self.waits, "order_start", new_doses, dose_time - max_wait, dose_time
        )
        orders = materialize(new_orders.union(affected_orders).distinct())
        doses = new_doses.union(
            _filter_matching_history(
                self.doses_seen,
                "dose_time",
                orders,
                order_start,
                order_start + max_wait,
            )
        )

        first_dose = F.when(dose_time <= order_start + max_wait, dose_time)
        return join_as_of(
            orders, doses, PATIENT_DRUG, "order_start", "dose_time", forward=True
        ).withColumns(
            {
                "first_dose": first_dose,
                "wait_minutes": elapsed_time(order_start, first_dose, "minute"),
            }
        )
