"""Dose-to-order matching, therapy courses and drug co-administration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.linkage import PATIENT_DAY_KEY, STAY_DAY_KEY
from wardlens.operators.joins import LookupTable
from wardlens.operators.ordered import join_as_of
from wardlens.operators.pairs import count_co_occurrences
from wardlens.operators.series import run_id
from wardlens.sources.schemas import PHARMACEUTICAL_CLASS
from wardlens.sources.scratch import materialize
from wardlens.sources.validation import filter_valid_rows

PATIENT_DRUG = ["project_id", "drug_code"]

MIN_DAYS_TOGETHER = 5


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep orders or doses with a known patient, drug and start time."""
    return filter_valid_rows(events, [*PATIENT_DRUG, "start_datetime"])


def match_doses_to_orders(doses: DataFrame, orders: DataFrame) -> DataFrame:
    """As-of join each dose to the latest order for that patient and drug, and flag whether it was still active.

    Ties on order start time are broken by the latest end time, with open-ended orders taking precedence.
    """
    dose_groups = filter_identified_events(doses).groupBy(
        *PATIENT_DRUG, F.col("start_datetime").alias("dose_time")
    )
    order_groups = filter_identified_events(orders).groupBy(
        *PATIENT_DRUG, F.col("start_datetime").alias("order_start")
    )
    latest_end = F.when(F.count("end_datetime") == F.count("*"), F.max("end_datetime"))
    status = (
        F.when(F.col("order_start").isNull(), "no_order")
        .when(F.col("order_end") < F.col("dose_time"), "expired")
        .otherwise("covered")
    )
    return join_as_of(
        dose_groups.agg(F.count("*").alias("dose_rows")),
        order_groups.agg(latest_end.alias("order_end")),
        PATIENT_DRUG,
        "dose_time",
        "order_start",
    ).withColumn("status", status)


def therapy_courses(stay_doses: DataFrame) -> DataFrame:
    """Group consecutive treatment dates into sequentially numbered courses per stay and pharmaceutical class."""
    therapy_key = ["adms_id", "drug_class"]
    return (
        stay_doses.withColumnRenamed(PHARMACEUTICAL_CLASS, "drug_class")
        .where(F.col("drug_class").isNotNull())
        .groupBy(*STAY_DAY_KEY, "drug_class")
        .agg(F.count("*").alias("doses"))
        .withColumn("run", run_id(therapy_key, "date"))
        .groupBy(*therapy_key, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("course_days"),
            F.sum("doses").alias("doses"),
        )
        .withColumn(
            "course_no",
            F.row_number().over(Window.partitionBy(*therapy_key).orderBy("first_date")),
        )
        .drop("run")
    )


def drug_pairs_same_day(
    doses: DataFrame, min_days: int = MIN_DAYS_TOGETHER
) -> DataFrame:
    """Find drug pairs that co-occur on at least ``min_days`` patient-days.

    ``lift`` is the ratio of observed co-occurrence to that expected if the drugs were independent. Drugs with
    fewer than ``min_days`` patient-days cannot form a qualifying pair, so they are filtered out before pairing.
    """
    drug_days = materialize(
        filter_identified_events(doses)
        .select("project_id", F.to_date("start_datetime").alias("date"), "drug_code")
        .distinct()
    )
    frequent_drugs = LookupTable(
        drug_days.groupBy("drug_code").count().where(F.col("count") >= min_days),
        ["drug_code"],
    )
    pairs = (
        count_co_occurrences(
            frequent_drugs.join_to(drug_days, "left_semi"),
            PATIENT_DAY_KEY,
            "drug_code",
            by=["project_id"],
        )
        .groupBy(
            F.col("item_a").alias("drug_code_a"), F.col("item_b").alias("drug_code_b")
        )
        .agg(F.sum("occasions").alias("days_together"), F.count("*").alias("patients"))
        .where(F.col("days_together") >= min_days)
    )
    treatment_days = drug_days.agg(
        F.count_distinct(*PATIENT_DAY_KEY).cast("double")
    ).scalar()
    lift = (
        F.col("days_together")
        * treatment_days
        / (F.col("days_a").cast("double") * F.col("days_b"))
    )
    return (
        pairs.join(frequent_drugs.table.toDF("drug_code_a", "days_a"), "drug_code_a")
        .join(frequent_drugs.table.toDF("drug_code_b", "days_b"), "drug_code_b")
        .select(*pairs.columns, "days_a", "days_b", lift.alias("lift"))
    )
