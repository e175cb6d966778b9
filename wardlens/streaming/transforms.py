"""Transformations that Structured Streaming supports natively. Each also works on batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.medication import is_drug
from wardlens.operators.intervals import explode_days
from wardlens.settings import INPATIENT_MODE, OUTPATIENT_MODE, DrugRules
from wardlens.sources.schemas import ORDER_MODE
from wardlens.sources.validation import filter_valid_rows, is_complete


def route_orders(orders: DataFrame, rules: DrugRules) -> DataFrame:
    """Add the ``route`` of each order: rejected, denied, inpatient, outpatient or other."""
    route = (
        F.when(~is_complete(), "rejected")
        .when(~is_drug(rules.order_denylist), "denied")
        .when(F.col(ORDER_MODE) == INPATIENT_MODE, "inpatient")
        .when(F.col(ORDER_MODE) == OUTPATIENT_MODE, "outpatient")
        .otherwise("other")
    )
    return orders.withColumn("route", route)


def rolling_admissions(admissions: DataFrame, window_days: int) -> DataFrame:
    """Compute admission counts and daily means per service over a centred window of ``window_days`` calendar days."""
    admission_date = F.to_date("start_datetime")
    return (
        explode_days(
            filter_valid_rows(admissions),
            F.date_sub(admission_date, window_days // 2),
            F.date_add(admission_date, window_days // 2),
        )
        .groupBy("hospital_service", "date")
        .agg(
            F.count("*").alias("admissions"),
            (F.count("*") / window_days).alias("daily_mean"),
        )
    )
