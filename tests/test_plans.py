"""Test the physical plan properties that let jobs scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    run_reference_sql,
    collect_sorted_rows,
    spark_settings,
)
from wardlens import Study
from wardlens.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    join_null_safe,
    inner_join_events,
    left_join_events,
)
from wardlens.operators.ordered import OrderedGroups, first_row_per_key, running_sum
from wardlens.operators.skew import SALT, salt_hot_keys

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "64"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def study(spark, sample_dir) -> Study:
    return Study(spark, sample_dir)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_order_filters_are_pushed_down(study, plan_of):
    plan = plan_of(study.eligible_orders)
    assert (
        "EqualTo(medication_order_mode_name,Inpatient)" in plan
        and steps(plan, "Exchange") == 0
    )


def test_cleaning_shuffles_dates_but_not_orders_or_doses(study, plan_of):
    shuffle_keys = set(
        re.findall(r"hashpartitioning\((\w+)", plan_of(study.clean_orders))
    )
    assert shuffle_keys == {"start_date", "start_year", "holiday_date"}
    assert steps(plan_of(study.clean_administrations), "Exchange") == 0


@pytest.mark.usefixtures("splitting")
def test_drug_lookup_above_broadcast_threshold_uses_salted_join(
    spark, sample_dir, plan_of
):
    with spark_settings(
        spark, {MAX_BROADCAST_BYTES_SETTING: "100", **MANY_PARTITIONS_CONF}
    ):
        doses = Study(spark, sample_dir).clean_administrations
        assert steps(plan_of(doses), "BroadcastExchange") == 0 and SALT in plan_of(
            doses
        )
        assert_same_table(
            doses.toArrow(), run_reference_sql("clean_administrations", sample_dir)
        )


def test_doses_are_shuffled_once_and_patient_days_are_never_broadcast(study, plan_of):
    plan = plan_of(
        study.doses_and_empty_days.groupBy("project_id", "date", "adms_id").count()
    )
    assert (steps(plan, "SortMergeJoin"), plan.count("hashpartitioning(")) == (1, 2)


def test_unused_columns_and_tables_are_pruned(study, plan_of):
    assert "principal_problem" not in plan_of(
        study.detailed_stays.select("adms_id", "patient_class")
    )
    plan = plan_of(study.cohort_with_activity.select("total_drugs_admin"))
    assert "patient_medication_orders" in plan and "patient_theatre_list" not in plan


def test_first_row_per_key_applies_partial_limit_before_shuffle(lopsided, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        first_row_per_key(lopsided, ["key"], ["id"])
    )


@pytest.mark.usefixtures("splitting")
def test_salting_distributes_duplicate_rows_and_preserves_results(spark, lopsided):
    events = lopsided.select("key")
    days = spark.range(30_000).select(F.col("id").cast("int").alias("key"))
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        salted = salt_hot_keys(events, ["key"])
        assert (
            get_max_partition_fraction(inner_join_events(days, events, ["key"])) > 1 / 3
        )
        assert (
            get_max_partition_fraction(inner_join_events(days, salted, ["key"])) < 0.08
        )
        assert SALT not in salt_hot_keys(days, ["key"]).columns
    assert collect_sorted_rows(
        left_join_events(days, salted, ["key"])
    ) == collect_sorted_rows(days.join(events, "key", "left"))


@pytest.mark.usefixtures("splitting")
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_splits_hot_group_across_partitions(spark, lopsided, keys):
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        scanned = (
            OrderedGroups.split(lopsided, keys, ["id"])
            .scan(total=running_sum("id"))
            .rows
        )
        assert get_max_partition_fraction(scanned.where("total >= 0")) < 0.1


def test_aqe_splits_skewed_join_with_aggregate(spark, lopsided, plan_of):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spark_settings(
        spark, NO_BROADCAST_CONF | MANY_PARTITIONS_CONF | small_thresholds
    ):
        joined = join_null_safe(lopsided, lopsided.groupBy("key").count(), ["key"])
        joined.collect()
        assert "skew=true" in plan_of(joined)
