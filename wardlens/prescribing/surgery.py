"""Perioperative antimicrobial prophylaxis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.theatre import filter_bookings_with_duration, was_performed
from wardlens.functions.dates import on_or_after
from wardlens.operators.joins import LookupTable
from wardlens.operators.ordered import OrderedGroups, running_max, running_sum
from wardlens.prescribing.treatment import filter_identified_events
from wardlens.settings import StudySettings
from wardlens.sources.schemas import THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize

ON_TIME = timedelta(minutes=60)
LOOK_BACK = timedelta(hours=24)
SHOULD_STOP_WITHIN = timedelta(hours=24)
FOLLOW_UP = timedelta(hours=72)

OPERATION = ["project_id", "start_datetime", "end_datetime"]


def surgical_prophylaxis(
    theatre: DataFrame, doses: DataFrame, orders: DataFrame, settings: StudySettings
) -> DataFrame:
    """Classify the timing of antimicrobial prophylaxis and count postoperative doses for each operation.

    Doses and four marker events per operation are sorted into one timeline per patient. The dose count for an
    interval is the difference between two running totals, which avoids a range join of operations to doses.
    """
    start = F.col("start_datetime")
    end = F.col("end_datetime")
    operations = (
        filter_bookings_with_duration(theatre)
        .where(was_performed() & (end > start))
        .select(OPERATION)
        .distinct()
    )
    markers = {
        "start": start,
        "end": end,
        "stop": end + F.lit(SHOULD_STOP_WITHIN),
        "last": end + F.lit(FOLLOW_UP),
    }
    marker_events = operations.select(
        "*", F.posexplode(F.array(*markers.values())).alias("moment", "time")
    )

    codes = (
        orders.where(F.col(THERAPEUTIC_CLASS) == settings.drugs.antimicrobial_class)
        .select("drug_code")
        .distinct()
    )
    dose_events = LookupTable(codes, ["drug_code"]).join_to(
        filter_identified_events(doses), "left_semi"
    )
    dose_events = dose_events.groupBy("project_id", start.alias("time")).agg(
        F.count_distinct("drug_code").alias("doses")
    )

    # Doses have a null ``moment`` and nulls sort first, so a marker's running total includes doses at its timestamp.
    timeline = materialize(
        marker_events.unionByName(dose_events, allowMissingColumns=True)
    )
    cumulative = OrderedGroups.split(
        timeline, ["project_id"], ["time", "moment", *OPERATION[1:]]
    ).scan(
        so_far=running_sum("doses"),
        latest=running_max(F.when(F.col("moment").isNull(), F.col("time"))),
    )

    def value_at(marker: str, column: str) -> Column:
        return F.max(
            F.when(F.col("moment") == list(markers).index(marker), F.col(column))
        )

    def count_doses_between(from_marker: str, to_marker: str) -> Column:
        return F.zeroifnull(value_at(to_marker, "so_far")) - F.zeroifnull(
            value_at(from_marker, "so_far")
        )

    last_preop_dose_time = F.when(
        value_at("start", "latest") >= start - F.lit(LOOK_BACK),
        value_at("start", "latest"),
    )
    timing = (
        F.when(last_preop_dose_time >= start - F.lit(ON_TIME), "on_time")
        .when(last_preop_dose_time.isNotNull(), "early")
        .when(count_doses_between("start", "end") > 0, "late")
        .otherwise("none")
    )
    return (
        cumulative.rows.where(F.col("moment").isNotNull())
        .groupBy(*OPERATION)
        .agg(
            on_or_after(start, settings.cutoff).alias("covid"),
            last_preop_dose_time.alias("last_dose_before"),
            timing.alias("timing"),
            count_doses_between("end", "last").alias("doses_after"),
            (count_doses_between("stop", "last") > 0).alias("prolonged"),
        )
    )
