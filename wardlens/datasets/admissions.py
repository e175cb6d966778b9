"""Transform raw admissions into cleaned stays and hospital days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import month_start, week_start, weekday_name
from wardlens.operators.categories import lump_top_n
from wardlens.operators.intervals import fill_open_end, explode_days
from wardlens.operators.joins import join_null_safe
from wardlens.operators.ordered import first_row_per_key
from wardlens.operators.skew import (
    SALT,
    HotKeys,
    add_salt_by_columns,
    salt_hot_keys,
    replicate_for_salted_join,
)
from wardlens.settings import DAY_CASE, INPATIENT, StudySettings
from wardlens.sources.validation import filter_valid_rows

ENCOUNTER_JOIN_KEY = ["project_id", "encounter_key"]
SPECIALTY_COLUMNS = ["tfc_code", "tfc_name", "directorate"]

# Records that match on these columns are duplicates of the same stay.
STAY_DEDUP_KEY = ["project_id", "start_date", "original_end_date", "tfc_name"]

# Columns needed to determine a stay's time range and join events to it.
CORE_COLUMNS = (
    "adms_id project_id encounter_key start_datetime end_datetime start_date original_end_date "
    "hosp_days_adms patient_class tfc_name directorate"
).split()

STAY_COLUMNS = (
    "adms_id project_id encounter_key start_datetime end_datetime start_date original_end_date "
    "hosp_days_adms patient_class patient_class_booked admission_type admission_source principal_problem "
    "tfc_code tfc_name directorate"
).split()

SPINE_COLUMNS = (
    "adms_id date project_id encounter_key start_datetime end_datetime original_end_date hosp_days_adms "
    "patient_class tfc_code tfc_name directorate admission_type admission_source principal_problem"
).split()


def get_recorded_stays(admissions: DataFrame) -> DataFrame:
    """Return valid admissions with their recorded dates. ``adms_id`` is the row position in the extract."""
    return (
        filter_valid_rows(admissions)
        .withColumnsRenamed(
            {"src_row": "adms_id", "patient_class": "patient_class_booked"}
        )
        .withColumns(
            {
                "start_date": F.to_date("start_datetime"),
                "original_end_date": F.to_date("end_datetime"),
            }
        )
    )


def calendar_features(settings: StudySettings) -> dict[str, Column]:
    """Derive calendar and length-of-stay columns from the recorded dates. End-date features are null for open stays."""
    start = F.col("start_date")
    end = F.col("original_end_date")
    return {
        "end_date": end,
        "los": F.datediff(end, start),
        "start_dow": weekday_name(start),
        "end_dow": weekday_name(end),
        "start_first_day_of_week": week_start(start),
        "end_first_day_of_week": week_start(end),
        "end_year_month": month_start(end),
        "before_go_live": start < F.lit(settings.go_live),
    }


def close_open_stays(stays: DataFrame) -> DataFrame:
    """Fill the ``end_datetime`` of open stays with the latest recorded discharge time."""
    return stays.withColumn(
        "end_datetime", fill_open_end(stays, "end_datetime", "end_datetime")
    )


def classify_stays(stays: DataFrame) -> DataFrame:
    """Add the number of calendar days each stay spans, and derive ``patient_class`` from it.

    The booked class reflects what was planned, whereas this one depends on whether the patient stayed past
    midnight. The class is null if the end date precedes the start date.
    """
    num_days = F.datediff(F.to_date("end_datetime"), "start_date") + 1
    patient_class = F.when(num_days == 1, DAY_CASE).when(num_days > 1, INPATIENT)
    return stays.withColumns(
        {"hosp_days_adms": num_days, "patient_class": patient_class}
    )


def with_admitting_specialty(stays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Add the specialty of each stay's first consultant episode. ``stays`` may be salted on ``ENCOUNTER_JOIN_KEY``."""
    order_by = ["start_datetime", "src_row"]
    first_episodes = first_row_per_key(
        filter_valid_rows(episodes).select(
            *ENCOUNTER_JOIN_KEY, *order_by, *SPECIALTY_COLUMNS
        ),
        ENCOUNTER_JOIN_KEY,
        order_by,
    )
    return join_null_safe(stays, first_episodes.drop(*order_by), ENCOUNTER_JOIN_KEY)


def group_duplicate_stays(
    admissions: DataFrame, episodes: DataFrame, settings: StudySettings
) -> DataFrame:
    """Aggregate duplicate records into one row per stay, with ``short_repeats`` and ``remaining`` counts.

    A short record is treated as spurious if the patient has another record starting that day. If exactly one
    record remains after excluding those, the row takes its values. If several remain, the stay is ambiguous.
    Using counts lets partial aggregation collapse duplicates within each task, so the subsequent window
    function sees one row per end date and specialty. Without hot patient keys, partial aggregation gains little,
    and a single repartition by patient serves the aggregation, the window and any downstream join by patient.
    """
    stays = close_open_stays(get_recorded_stays(admissions))
    if frequent_patients(admissions):
        stays = with_admitting_specialty(
            salt_hot_keys(stays, ENCOUNTER_JOIN_KEY), episodes
        )
    else:
        stays = with_admitting_specialty(stays, episodes).repartition("project_id")
    is_short = F.col("end_datetime") < F.col("start_datetime") + F.lit(
        timedelta(minutes=settings.short_stay_minutes)
    )
    same_day_count = F.sum("entries").over(
        Window.partitionBy("project_id", "start_date")
    )
    grouped_stays = (
        stays.withColumn("is_short", F.coalesce(is_short, F.lit(False)))
        .groupBy(*STAY_DEDUP_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_short").alias("short_entries"),
            *(
                F.min_by(name, "is_short").alias(name)
                for name in stays.columns
                if name not in STAY_DEDUP_KEY
            ),
        )
        .withColumn(
            "short_repeats",
            F.when(same_day_count > 1, F.col("short_entries")).otherwise(0),
        )
    )
    remaining_count = F.col("entries") - F.col("short_repeats")
    return classify_stays(grouped_stays).select(
        *STAY_COLUMNS, "short_repeats", remaining_count.alias("remaining")
    )


def clean_stays(
    admissions: DataFrame, episodes: DataFrame, settings: StudySettings
) -> DataFrame:
    """Return closed, classified stays with their specialty, excluding short repeats and ambiguous duplicates."""
    return (
        group_duplicate_stays(admissions, episodes, settings)
        .where(F.col("remaining") == 1)
        .select(STAY_COLUMNS)
    )


def select_admission_details(admissions: DataFrame) -> DataFrame:
    """Select each admission's text columns, keyed by ``adms_id``. They are too wide to carry through linkage."""
    return get_recorded_stays(admissions).select(
        "adms_id",
        "patient_class_booked",
        "admission_type",
        "admission_source",
        "principal_problem",
    )


def frequent_patients(admissions: DataFrame) -> HotKeys | None:
    """Find patient IDs with too many admissions for one task, such as the placeholder for unidentified patients."""
    return HotKeys.find(filter_valid_rows(admissions), ["project_id"])


def with_patient_columns(
    stays: DataFrame, patients: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Left join deduplicated stays to a table with one row per patient, salting ``hot_keys`` to reduce skew."""
    salted_stays = add_salt_by_columns(stays, hot_keys, STAY_DEDUP_KEY)
    patients, join_keys = replicate_for_salted_join(
        patients, salted_stays, ["project_id"]
    )
    return salted_stays.join(patients, join_keys, "left").drop(SALT)


def with_admission_count(
    stays: DataFrame, admissions: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Add each patient's count of recorded admissions, including those removed by cleaning."""
    admission_counts = (
        filter_valid_rows(admissions)
        .groupBy("project_id")
        .agg(F.count("*").alias("number_of_stays"))
    )
    return with_patient_columns(stays, admission_counts, hot_keys).select(
        *stays.columns, "number_of_stays"
    )


def occupies_a_bed() -> Column:
    """Return a predicate for stays with at least one hospital day, i.e. whose recorded dates are not reversed."""
    return F.coalesce("original_end_date", "start_date") >= F.col("start_date")


def with_last_date(stays: DataFrame) -> DataFrame:
    """Filter to stays that occupy a bed and add ``last_date``, their final day in hospital.

    Open stays end at the latest admission date, the last day known to be fully recorded.
    """
    last_date = fill_open_end(stays, "original_end_date", "start_date")
    return stays.where(occupies_a_bed()).withColumn("last_date", last_date)


def explode_hospital_days(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per ``date``, from ``start_date`` to ``last_date``."""
    return explode_days(stays, "start_date", "last_date")


def patient_day_spine(stays: DataFrame) -> DataFrame:
    """Build a date spine with one row per cleaned stay and hospital day, repeating the stay's columns on each row."""
    return explode_hospital_days(with_last_date(stays)).select(SPINE_COLUMNS)


def linkable_stays(stays: DataFrame, settings: StudySettings) -> DataFrame:
    """Prepare stays for joining to events by pooling rare specialties and suffixing timestamps with ``_adms``."""
    return lump_top_n(
        with_last_date(stays), "tfc_name", settings.top_specialties
    ).withColumnsRenamed(
        {"start_datetime": "start_datetime_adms", "end_datetime": "end_datetime_adms"}
    )
