"""Clean and classify medication orders and administered doses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import month_start, week_start, weekday_name
from wardlens.functions.text import contains_any
from wardlens.operators.joins import LookupTable
from wardlens.operators.series import with_working_day
from wardlens.settings import INPATIENT_MODE, DrugRules
from wardlens.sources.schemas import (
    DRUG_CLASSES,
    ORDER_MODE,
    PHARMACEUTICAL_CLASS,
    PHARMACEUTICAL_SUBCLASS,
    THERAPEUTIC_CLASS,
)
from wardlens.sources.validation import filter_valid_rows


def is_drug(denylist: tuple[str, ...]) -> Column:
    """Check whether ``drug_name`` is non-null and contains no denylisted term."""
    return F.col("drug_name").isNotNull() & ~contains_any("drug_name", denylist)


def filter_drug_orders(orders: DataFrame, rules: DrugRules) -> DataFrame:
    """Return valid orders of any order mode, excluding non-drug entries."""
    return filter_valid_rows(orders).where(is_drug(rules.order_denylist))


def build_order_calendar(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build calendar features for each distinct order date.

    ``first_day_of_week`` is the earliest order date in the same calendar year and ISO week, so it is not
    always a Monday.
    """
    order_date = F.col("start_date")
    features = {
        "start_dow": weekday_name(order_date),
        "start_week": F.weekofyear(order_date),
        "start_month": F.month(order_date),
        "start_year": F.year(order_date),
        "start_year_month": month_start(order_date),
    }
    dates = (
        filter_valid_rows(orders)
        .select(F.to_date("start_datetime").alias("start_date"))
        .distinct()
    )
    return with_working_day(
        dates.withColumns(features), "start_date", holidays
    ).withColumn(
        "first_day_of_week",
        F.min(order_date).over(Window.partitionBy("start_year", "start_week")),
    )


def clean_orders(orders: DataFrame, holidays: DataFrame, rules: DrugRules) -> DataFrame:
    """Filter to drug orders and add calendar features.

    The features are computed once per date and broadcast to avoid shuffling the orders.
    """
    calendar = build_order_calendar(orders, holidays)
    drug_orders = filter_drug_orders(orders, rules).withColumn(
        "start_date", F.to_date("start_datetime")
    )
    return drug_orders.join(F.broadcast(calendar), "start_date").select(
        *orders.columns, *calendar.columns
    )


def impute_nutrition(df: DataFrame, rules: DrugRules) -> DataFrame:
    """Impute missing drug classes for products identified by name as intravenous nutrition."""
    markers_by_level = {
        THERAPEUTIC_CLASS: rules.therapeutic_nutrition_markers,
        PHARMACEUTICAL_CLASS: rules.pharmaceutical_nutrition_markers,
        PHARMACEUTICAL_SUBCLASS: rules.pharmaceutical_nutrition_markers,
    }
    return df.withColumns(
        {
            level: F.coalesce(
                level, F.when(contains_any("drug_name", markers), rules.nutrition_class)
            )
            for level, markers in markers_by_level.items()
        }
    )


def eligible_orders(orders: DataFrame, rules: DrugRules) -> DataFrame:
    """Return the inpatient orders that count as medication, including unclassified drugs."""
    inpatient_orders = filter_drug_orders(orders, rules).where(
        F.col(ORDER_MODE) == INPATIENT_MODE
    )
    drug_class = F.col(THERAPEUTIC_CLASS)
    return (
        impute_nutrition(inpatient_orders, rules)
        .where(drug_class.isNull() | ~drug_class.isin(*rules.excluded_order_classes))
        .select(
            "project_id",
            F.to_date("start_datetime").alias("start_date"),
            "start_datetime",
            "end_datetime",
            "drug_code",
            "drug_name",
            *DRUG_CLASSES,
            "admins_this_period",
        )
    )


def count_drug_classifications(orders: DataFrame, rules: DrugRules) -> DataFrame:
    """Count orders (``n_orders``) per ``drug_code`` and classification."""
    return (
        filter_drug_orders(orders, rules)
        .groupBy("drug_code", *DRUG_CLASSES)
        .agg(F.count("*").alias("n_orders"))
    )


def build_drug_lookup(orders: DataFrame, rules: DrugRules) -> DataFrame:
    """Return the code, name and classes of each ordered drug, as they appear in the linked tables."""
    return impute_nutrition(filter_drug_orders(orders, rules), rules).select(
        "drug_code", "drug_name", *DRUG_CLASSES
    )


def clean_administrations(
    doses: DataFrame, orders: DataFrame, rules: DrugRules
) -> DataFrame:
    """Enrich valid doses with date columns and drug classes looked up from the orders.

    A drug code with two classifications duplicates its doses; ``drug_lookup_conflicts`` lists these codes.
    """
    class_lookup = LookupTable(
        count_drug_classifications(orders, rules).drop("n_orders"), ["drug_code"]
    )
    return class_lookup.join_to(filter_valid_rows(doses)).withColumns(
        {
            "start_date": F.to_date("start_datetime"),
            "start_year_month": month_start("start_datetime"),
            "first_day_of_week": week_start("start_datetime"),
        }
    )


def medication_doses(administrations: DataFrame, rules: DrugRules) -> DataFrame:
    """Filter cleaned doses to drugs, impute nutrition classes and rename columns for the join to stays."""
    return impute_nutrition(
        administrations.where(is_drug(rules.dose_denylist)), rules
    ).select(
        "project_id",
        F.col("start_date").alias("date"),
        F.col("start_datetime").alias("start_datetime_meds_given"),
        "drug_code",
        "drug_name",
        *DRUG_CLASSES,
    )
