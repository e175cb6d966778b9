"""Hospital stay metrics: spells, hourly census, bed days by treating specialty, and readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.admissions import ENCOUNTER_JOIN_KEY, with_last_date
from wardlens.functions.arithmetic import rate
from wardlens.functions.dates import (
    elapsed_time,
    from_epoch_hour,
    to_epoch_hour,
    on_or_after,
    period_label,
    week_start,
)
from wardlens.operators.intervals import (
    TIME_RESOLUTION,
    fill_open_end,
    explode_days,
    interval_census,
    merge_intervals,
)
from wardlens.operators.joins import join_null_safe
from wardlens.operators.ordered import join_as_of, last_row_per_key
from wardlens.operators.skew import salt_hot_keys
from wardlens.settings import INPATIENT, StudySettings
from wardlens.sources.validation import filter_valid_rows

READMISSION_DAYS = 30

STAY_QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}


def merge_stays_into_spells(admissions: DataFrame) -> DataFrame:
    """Merge each patient's overlapping, duplicate and adjacent stays into continuous spells."""
    valid_admissions = filter_valid_rows(admissions)
    stays = valid_admissions.select(
        "project_id",
        F.col("start_datetime").alias("spell_start"),
        fill_open_end(valid_admissions, "end_datetime", "end_datetime").alias(
            "spell_end"
        ),
        F.lit(1).alias("stays"),
        F.col("src_row").alias("first_adms_id"),
        F.col("end_datetime").isNull().alias("is_open"),
    ).where(F.col("spell_end") >= F.col("spell_start"))
    aggregations = {"stays": F.sum, "first_adms_id": F.min, "is_open": F.max}
    nights = F.datediff(F.to_date("spell_end"), F.to_date("spell_start")).alias(
        "nights"
    )
    return merge_intervals(
        stays, ["project_id"], "spell_start", "spell_end", aggregations
    ).select(
        "project_id",
        "spell_start",
        "spell_end",
        "stays",
        "first_adms_id",
        nights,
        "is_open",
    )


def compute_hourly_census(stays: DataFrame) -> DataFrame:
    """Count active stays, arrivals and departures per directorate and clock hour. Open stays have no departure."""
    census = interval_census(
        stays.where(F.col("end_datetime") > F.col("start_datetime")),
        ["directorate"],
        to_epoch_hour("start_datetime"),
        to_epoch_hour(F.col("end_datetime") - F.lit(TIME_RESOLUTION)),
        departs=F.col("original_end_date").isNotNull(),
    )
    hour_start = from_epoch_hour("tick").alias("hour_start")
    return census.select("directorate", hour_start, "present", "arrivals", "departures")


def _build_care_intervals(episodes: DataFrame) -> DataFrame:
    """Split each encounter's timeline into intervals by treating specialty, which is null before the first episode.

    Only the last episode per date is kept, so the window has one row per date. Null bounds are open-ended.
    """
    order_cols = ["start_datetime", "src_row"]
    dated_episodes = filter_valid_rows(episodes).select(
        *ENCOUNTER_JOIN_KEY,
        F.to_date("start_datetime").alias("day"),
        *order_cols,
        "tfc_name",
    )
    window = Window.partitionBy(*ENCOUNTER_JOIN_KEY).orderBy("day")
    episode_interval = F.struct(
        F.col("day").alias("since"),
        "until",
        F.col("tfc_name").alias("treating_tfc_name"),
    )
    pre_episode_interval = F.struct(
        F.lit(None).alias("since"),
        F.date_sub("day", 1).alias("until"),
        F.lit(None).alias("treating_tfc_name"),
    )
    intervals = F.when(
        F.col("position") == 1, F.array(pre_episode_interval, episode_interval)
    ).otherwise(F.array(episode_interval))
    return (
        last_row_per_key(dated_episodes, [*ENCOUNTER_JOIN_KEY, "day"], order_cols)
        .withColumns(
            {
                "until": F.date_sub(F.lead("day").over(window), 1),
                "position": F.row_number().over(window),
            }
        )
        .select(*ENCOUNTER_JOIN_KEY, F.inline(intervals))
    )


def episode_bed_days(stays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Count weekly bed days by admitting specialty and each day's treating specialty."""
    stay_intervals = join_null_safe(
        salt_hot_keys(with_last_date(stays), ENCOUNTER_JOIN_KEY),
        _build_care_intervals(episodes),
        ENCOUNTER_JOIN_KEY,
    )
    return (
        explode_days(
            stay_intervals,
            F.greatest("start_date", "since"),
            F.least("last_date", "until"),
        )
        .withColumnRenamed("tfc_name", "admitting_tfc_name")
        .groupBy(
            week_start("date").alias("week_start"),
            "admitting_tfc_name",
            "treating_tfc_name",
        )
        .agg(F.count("*").alias("bed_days"))
    )


def compute_readmission_rates(
    stays: DataFrame, settings: StudySettings, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the share of inpatient discharges readmitted as inpatients within ``within_days``, by specialty and period.

    Discharges without a complete follow-up window are excluded, since they would understate the rate.
    """
    inpatients = stays.where(F.col("patient_class") == INPATIENT)
    follow_up_end = F.date_add("original_end_date", within_days)
    discharges = inpatients.where(
        follow_up_end <= stays.agg(F.max("start_date")).scalar()
    )
    with_next_stay = join_as_of(
        discharges.select(
            "project_id", "end_datetime", "original_end_date", "tfc_name"
        ),
        inpatients.select("project_id", F.col("start_datetime").alias("next_start")),
        ["project_id"],
        "end_datetime",
        "next_start",
        forward=True,
        inclusive=False,
    )
    period = period_label(
        on_or_after("original_end_date", settings.cutoff), settings.period_labels
    )
    return (
        with_next_stay.groupBy("tfc_name", period.alias("period"))
        .agg(
            F.count("*").alias("discharges"),
            F.count_if(F.to_date("next_start") <= follow_up_end).alias("readmitted"),
        )
        .withColumn("rate", rate("readmitted", "discharges"))
    )


def estimate_stay_quantiles(
    admissions: DataFrame, settings: StudySettings, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and the 95th percentile of length of stay in hours, by service and period."""
    stay_hours = elapsed_time("start_datetime", "end_datetime", "hour")
    quantiles = F.percentile_approx(
        stay_hours, list(STAY_QUANTILES.values()), int(1 / rank_error)
    )
    period = period_label(
        on_or_after("start_datetime", settings.cutoff), settings.period_labels
    )
    return (
        admissions.where(F.col("end_datetime") >= F.col("start_datetime"))
        .groupBy("hospital_service", period.alias("period"))
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(STAY_QUANTILES)
            ),
        )
    )
