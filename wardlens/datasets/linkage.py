"""Link orders, doses, operations and patient demographics to stays.

Events have no stay ID, so they are joined to stay days on patient and date. Including the date in the join
key turns a range join into an equi-join and reduces skew by spreading high-volume patients across dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import (
    select_admission_details,
    explode_hospital_days,
    with_patient_columns,
)
from wardlens.functions.arithmetic import rate, sum_if_complete
from wardlens.functions.dates import (
    age_in_years,
    elapsed_time,
    day_start,
    month_start,
    on_or_after,
)
from wardlens.operators.categories import find_common_levels, lump_other_levels
from wardlens.operators.codebook import Codebook
from wardlens.operators.intervals import explode_days
from wardlens.operators.joins import (
    inner_join_events,
    left_join_events,
    force_sort_merge_join,
)
from wardlens.operators.lanes import IS_FIRST_COPY, LANE, LanePartitioner
from wardlens.operators.skew import (
    SALT,
    HotKeys,
    repartition_by_row_count,
    salt_hot_keys,
)
from wardlens.settings import StudySettings
from wardlens.sources.schemas import (
    DRUG_CLASSES,
    PHARMACEUTICAL_CLASS,
    PHARMACEUTICAL_SUBCLASS,
)
from wardlens.sources.scratch import materialize

PATIENT_DAY_KEY = ["project_id", "date"]

# Linked rows are already partitioned by patient and date, so grouping by this key avoids another shuffle.
STAY_DAY_KEY = [*PATIENT_DAY_KEY, "adms_id"]

STAY_INTERVAL_COLUMNS = ["start_datetime_adms", "end_datetime_adms"]
ORDER_TIME = "start_datetime_meds"
DOSE_TIME = "start_datetime_meds_given"

DAY_COLUMNS = [
    "adms_id",
    "date",
    "project_id",
    "patient_class",
    "tfc_name",
    *STAY_INTERVAL_COLUMNS,
]
SURGERY_COLUMNS = ["theatre_performed_per_adms", "theatre_procedure_ever"]
PATIENT_COLUMNS = ["sex", "age_years"]

# Stay and order attributes saved in the linked tables in addition to the core analysis columns.
STAY_DETAIL_COLUMNS = (
    "directorate admission_type admission_source principal_problem hosp_days_adms original_end_date"
).split()
ORDER_DETAIL_COLUMNS = ["drug_name", PHARMACEUTICAL_CLASS, PHARMACEUTICAL_SUBCLASS]

FACT_COLUMNS = (
    "adms_id project_id patient_class tfc_name start_datetime_adms end_datetime_adms original_end_date "
    "hosp_days_adms sex age_years principal_problem admission_type admission_source admission_type_orig "
    "admission_source_orig theatre_performed_per_adms theatre_procedure_ever total_drugs_ordered "
    "total_drugs_admin los_days los_minutes drugs_per_los covid"
).split()


def salt_events(events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Salt events for a row-level join, handling patient-day keys that are skewed in ``events`` or ``days``."""
    return salt_hot_keys(events, PATIENT_DAY_KEY, against=days)


def repartition_by_day(events: DataFrame, size: int) -> DataFrame:
    """Repartition :func:`salt_events` output for a join of ``size`` rows and subsequent aggregation by day."""
    return repartition_by_row_count(
        events,
        [*PATIENT_DAY_KEY, SALT] if SALT in events.columns else PATIENT_DAY_KEY,
        size,
    )


def with_demographics(
    stays: DataFrame, demographics: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Add ``sex`` and ``age_years`` at admission; both are null for unmatched patients."""
    return (
        with_patient_columns(stays, demographics, hot_keys)
        .withColumn("age_years", age_in_years("date_of_birth", "start_date"))
        .drop("date_of_birth")
    )


def paediatric_stays(
    stays: DataFrame,
    demographics: DataFrame,
    hot_keys: HotKeys | None,
    settings: StudySettings,
) -> DataFrame:
    """Filter to stays with a known age within the limit. ``covid`` flags stays starting on or after the cutoff."""
    return (
        with_demographics(stays, demographics, hot_keys)
        .where(F.col("age_years") <= settings.max_age_years)
        .withColumn("covid", on_or_after("start_date", settings.cutoff))
    )


def aggregate_orders_per_stay(days: DataFrame, orders: DataFrame) -> DataFrame:
    """Count orders and sum their reported doses per stay, matching on date regardless of time of day.

    Orders are pre-aggregated by patient and date, so each hospital day joins to at most one row.
    """
    daily_totals = orders.groupBy("project_id", F.col("start_date").alias("date")).agg(
        F.count("*").alias("orders"), F.sum("admins_this_period").alias("doses")
    )
    return (
        inner_join_events(days, daily_totals, PATIENT_DAY_KEY)
        .groupBy("adms_id")
        .agg(
            F.sum("orders").alias("total_drugs_ordered"),
            F.sum("doses").alias("total_drugs_admin"),
        )
    )


def aggregate_procedures_per_stay(days: DataFrame, operations: DataFrame) -> DataFrame:
    """Sum the procedures performed on each stay's dates; the total is null if any operation's count is null."""
    daily_totals = operations.groupBy(*PATIENT_DAY_KEY).agg(
        sum_if_complete("number_of_procedures").alias("procedures")
    )
    per_stay = inner_join_events(days, daily_totals, PATIENT_DAY_KEY).groupBy("adms_id")
    return per_stay.agg(
        sum_if_complete("procedures").alias("theatre_performed_per_adms")
    )


def with_activity(
    stays: DataFrame, orders_per_stay: DataFrame, procedures_per_stay: DataFrame
) -> DataFrame:
    """Join :func:`aggregate_orders_per_stay` and :func:`aggregate_procedures_per_stay` totals, filling nulls with 0."""
    total_columns = (
        "total_drugs_ordered",
        "total_drugs_admin",
        "theatre_performed_per_adms",
    )
    return (
        stays.join(orders_per_stay, "adms_id", "left")
        .join(procedures_per_stay, "adms_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in total_columns})
        .withColumn("theatre_procedure_ever", F.col("theatre_performed_per_adms") > 0)
    )


def admission_routes(
    stays: DataFrame, admissions: DataFrame, settings: StudySettings
) -> DataFrame:
    """Return admission details, pooling the admission types and sources that are rare in ``stays``."""
    routes = select_admission_details(admissions)
    pooled_columns = ["admission_type", "admission_source"]
    level_counts = materialize(
        stays.join(routes, "adms_id").groupBy(*pooled_columns).count()
    )
    for name in pooled_columns:
        common_levels = find_common_levels(
            level_counts, name, settings.min_level_rows, weight="count"
        )
        routes = lump_other_levels(
            routes.withColumn(f"{name}_orig", F.col(name)), name, common_levels
        )
    return routes


def admission_facts(stays: DataFrame, routes: DataFrame) -> DataFrame:
    """Build one fact row per stay with activity totals, length of stay and admission route."""
    return (
        stays.join(routes, "adms_id")
        .withColumns(
            {
                "los_days": elapsed_time(*STAY_INTERVAL_COLUMNS, "day"),
                "los_minutes": elapsed_time(*STAY_INTERVAL_COLUMNS, "minute"),
            }
        )
        .withColumn("drugs_per_los", rate("total_drugs_ordered", "los_days"))
        .select(FACT_COLUMNS)
    )


def admission_theatre(days: DataFrame, operations: DataFrame) -> DataFrame:
    """Join each operation to all of the patient's stays active on that date, regardless of time of day."""
    stay_days = days.select("adms_id", *PATIENT_DAY_KEY, "patient_class", "tfc_name")
    detail_columns = [
        name for name in operations.columns if name not in PATIENT_DAY_KEY
    ]
    return inner_join_events(
        stay_days, salt_events(operations, days), PATIENT_DAY_KEY
    ).select(*stay_days.columns, *detail_columns)


def _with_admission_details(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    return stays.join(select_admission_details(admissions), "adms_id")


def _month_number() -> Column:
    return F.unix_date(month_start("date")).alias("month")


def _build_stay_months(
    stays: DataFrame, daily_counts: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Compute the date range, ``empty_days`` bitmask and join cost (``work``) per stay and ``month``.

    ``daily_counts`` holds the ``events`` count per patient and date. Events that match no stay also add to the join
    cost, under a null stay ID. The result is partitioned by ``owner``, which is the same for all rows of a stay. Each
    entry in ``count_conditions`` adds a column counting the days that satisfy it.
    """
    days = force_sort_merge_join(explode_hospital_days(stays)).join(
        daily_counts, PATIENT_DAY_KEY, "full"
    )
    empty_day_bit = F.call_function(
        "shiftleft", F.col("events").isNull().cast("long"), F.day("date")
    )
    return (
        days.withColumns(
            {"owner": F.coalesce("adms_id", "project_id"), **count_conditions}
        )
        .repartition("owner")
        .groupBy("owner", "adms_id", "project_id", _month_number())
        .agg(
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
            F.bit_or(empty_day_bit).alias("empty_days"),
            F.sum(F.coalesce("events", F.lit(1))).alias("work"),
            *(F.count_if(name).alias(name) for name in count_conditions),
        )
    )


def _join_events_by_month(
    stays: DataFrame,
    stay_months: DataFrame,
    events: DataFrame,
    drugs: Codebook,
    event_filter: Column,
) -> DataFrame:
    """Join :func:`_build_stay_months` days to events matching ``event_filter``, with a placeholder per empty day.

    The join is partitioned by month and patient, so stay columns are shuffled once per month and only then exploded
    into days. Each task receives one or two months, already sorted, and can write them without another sort.
    Drug columns are dictionary-encoded with the ``drugs`` codebook during the shuffle and sort.
    """
    stay_months = materialize(stay_months.drop("owner"))
    partitioner = LanePartitioner.plan(
        stay_months, "month", "project_id", F.col("work")
    )
    days = explode_days(
        partitioner.with_copies(stays.join(stay_months.drop("project_id"), "adms_id")),
        "from_date",
        "to_date",
    )
    event_keys = {key: f"_event_{key}" for key in (*PATIENT_DAY_KEY, LANE)}
    events = partitioner.dealt(
        drugs.encode(events).select("*", _month_number())
    ).withColumnsRenamed(event_keys)
    same_month = month_start("date") == month_start(event_keys["date"])
    join_conditions = [
        same_month,
        *(F.col(key) == F.col(event_key) for key, event_key in event_keys.items()),
    ]
    is_placeholder = F.col(IS_FIRST_COPY) & (F.getbit("empty_days", F.day("date")) == 1)
    return drugs.decode(
        force_sort_merge_join(days)
        .join(events, join_conditions, "left")
        .where(is_placeholder | event_filter)
    )


def admission_day_orders(
    stays: DataFrame, orders: DataFrame, admissions: DataFrame, drugs: Codebook
) -> DataFrame:
    """Return one row per hospital day and order placed that day; a day without orders gets one row with nulls."""
    stay_columns = [
        "adm_no_drugs",
        *SURGERY_COLUMNS,
        *PATIENT_COLUMNS,
        *STAY_DETAIL_COLUMNS,
    ]
    order_columns = [
        ORDER_TIME,
        "drug_code",
        "drug_name",
        *DRUG_CLASSES,
        "admins_this_period",
    ]
    orders = orders.withColumnsRenamed(
        {"start_date": "date", "start_datetime": ORDER_TIME}
    )
    orders = orders.select(*PATIENT_DAY_KEY, *order_columns)
    stay_months = _build_stay_months(
        stays, orders.groupBy(*PATIENT_DAY_KEY).agg(F.count("*").alias("events"))
    )
    enriched_stays = _with_admission_details(stays, admissions).withColumn(
        "adm_no_drugs", F.col("total_drugs_ordered") == 0
    )
    linked = _join_events_by_month(
        enriched_stays, stay_months, orders, drugs, F.col(ORDER_TIME).isNotNull()
    )
    return linked.select(*DAY_COLUMNS, *order_columns, *stay_columns)


def _within_stay(timestamp: Column) -> Column:
    return timestamp.between(F.col("start_datetime_adms"), F.col("end_datetime_adms"))


def doses_in_stay(days: DataFrame, doses: DataFrame) -> DataFrame:
    """Join each dose to all of the patient's stays whose admission-to-discharge interval contains it."""
    return inner_join_events(days, doses, PATIENT_DAY_KEY).where(
        _within_stay(F.col(DOSE_TIME))
    )


def doses_and_empty_days(days: DataFrame, doses: DataFrame) -> DataFrame:
    """Return the :func:`doses_in_stay` rows plus a placeholder for each day on which the patient had no doses.

    A day whose doses all fall outside the stay interval produces no rows.
    """
    dose_time = F.col(DOSE_TIME)
    return left_join_events(days, doses, PATIENT_DAY_KEY).where(
        dose_time.isNull() | _within_stay(dose_time)
    )


def _clip_stay_times_to_date(days: DataFrame) -> DataFrame:
    """Clip each stay interval to the row's date, so stays spanning the full day have identical intervals."""
    start, end = map(F.col, STAY_INTERVAL_COLUMNS)
    midnight = day_start("date")
    next_midnight = day_start(F.date_add("date", 1))
    clipped = F.when(start < midnight, midnight).otherwise(start), F.when(
        end > next_midnight, next_midnight
    ).otherwise(end)
    return days.withColumns(dict(zip(STAY_INTERVAL_COLUMNS, clipped)))


def collapse_equivalent_days(days: DataFrame, size: int, *counts: Column) -> DataFrame:
    """Count ``stays`` per patient, date, patient class and clipped interval, keeping one representative ``adms_id``.

    When only dose counts are needed, joining to these rows instead of ``days`` avoids fan-out from overlapping
    stays. The aggregation reuses the shuffle already required by that join of ``size`` rows.
    ``counts`` are additional aggregate expressions evaluated per group.
    """
    days = repartition_by_row_count(
        _clip_stay_times_to_date(days), PATIENT_DAY_KEY, size
    )
    grouped = days.groupBy(*PATIENT_DAY_KEY, "patient_class", *STAY_INTERVAL_COLUMNS)
    return grouped.agg(
        F.min("adms_id").alias("adms_id"), F.count("*").alias("stays"), *counts
    )


def with_dose_counts(dose_rows: DataFrame) -> DataFrame:
    """Add the row weights ``meds_given`` and ``doses``; ``doses`` is 0 for placeholder rows."""
    stays = F.col("stays")
    return dose_rows.withColumns(
        {
            "meds_given": stays,
            "doses": F.when(F.col(DOSE_TIME).isNull(), 0).otherwise(stays),
        }
    )


def doses_per_stay_day(days: DataFrame, doses: DataFrame) -> DataFrame:
    """Count in-stay ``doses`` per stay day, omitting days with none. Equivalent days share one computed count."""
    days = _clip_stay_times_to_date(days)
    interval_keys = [*PATIENT_DAY_KEY, *STAY_INTERVAL_COLUMNS]
    counts = (
        doses_in_stay(days.select(interval_keys).distinct(), doses)
        .groupBy(interval_keys)
        .agg(F.count("*").alias("doses"))
    )
    return (
        force_sort_merge_join(days)
        .join(counts, interval_keys)
        .drop(*STAY_INTERVAL_COLUMNS)
    )


def _build_dose_stay_months(stays: DataFrame, doses: DataFrame) -> DataFrame:
    """Run :func:`_build_stay_months` for doses and add a stay-level ``has_doses`` flag.

    The flag is only needed for stays with a dose-free date, so any other date belongs to a multi-day stay. Once doses
    after the last recorded discharge are ignored, such a stay is unbounded on at least one side of that date. It
    therefore contains a dose on that date if and only if it contains the date's first or last dose.
    """
    eligible_dose_time = F.when(
        F.col(DOSE_TIME) <= stays.agg(F.max("end_datetime_adms")).scalar(),
        F.col(DOSE_TIME),
    )
    daily_counts = doses.groupBy(*PATIENT_DAY_KEY).agg(
        F.count("*").alias("events"),
        F.min(eligible_dose_time).alias("first"),
        F.max(eligible_dose_time).alias("last"),
    )
    stay_months = _build_stay_months(
        stays,
        daily_counts,
        has_doses=_within_stay(F.col("first")) | _within_stay(F.col("last")),
    )
    return stay_months.withColumn(
        "has_doses", F.sum("has_doses").over(Window.partitionBy("owner", "adms_id")) > 0
    )


def admission_administrations(
    stays: DataFrame,
    doses: DataFrame,
    demographics: DataFrame,
    hot_keys: HotKeys | None,
    drugs: Codebook,
    admissions: DataFrame,
) -> DataFrame:
    """Return the :func:`doses_and_empty_days` rows with sex, age and an ``adm_no_drugs`` flag for dose-free stays.

    The first pass uses only IDs and timestamps to count doses per day. Stay and drug attributes are only included
    in the second pass, which performs the join.
    """
    stay_columns = [*PATIENT_COLUMNS, *STAY_DETAIL_COLUMNS]
    dose_time = F.col(DOSE_TIME)
    enriched_stays = _with_admission_details(
        with_demographics(stays, demographics, hot_keys), admissions
    )
    return (
        _join_events_by_month(
            enriched_stays,
            _build_dose_stay_months(stays, doses),
            doses,
            drugs,
            _within_stay(dose_time),
        )
        .withColumn("adm_no_drugs", dose_time.isNull() & ~F.col("has_doses"))
        .select(
            *DAY_COLUMNS,
            DOSE_TIME,
            "drug_code",
            "drug_name",
            *DRUG_CLASSES,
            "adm_no_drugs",
            *stay_columns,
        )
    )
