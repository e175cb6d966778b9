"""Cluster stays by the mix of drug classes they received.

Uses k-means with deterministic initialization: stays are first grouped by their dominant class. Spark ML samples
its initial centroids per partition, so its clusters would depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import nested_literal
from wardlens.functions.dates import on_or_after
from wardlens.operators.joins import LookupTable
from wardlens.settings import OTHER_LEVEL, StudySettings
from wardlens.sources.schemas import THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize

CLUSTERS = 8

# Stop once another iteration would reassign no more than this fraction of the stays.
CONVERGENCE_THRESHOLD = 0.02


def build_drug_profiles(stay_doses: DataFrame, settings: StudySettings) -> DataFrame:
    """Build each stay's ``profile``: the share of its doses in each therapeutic class, in descending order."""
    drug_class = F.coalesce(THERAPEUTIC_CLASS, F.lit(OTHER_LEVEL)).alias("drug_class")
    sorted_counts = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "drug_class"))
    )

    def to_share(entry: Column) -> Column:
        return F.struct(
            entry["drug_class"].alias("drug_class"),
            (-entry["minus_n"] / F.col("doses")).alias("share"),
        )

    return (
        stay_doses.groupBy(
            "adms_id",
            on_or_after("start_datetime_adms", settings.cutoff).alias("covid"),
            drug_class,
        )
        .agg(F.count("*").alias("n"))
        .groupBy("adms_id", "covid")
        .agg(F.sum("n").alias("doses"), sorted_counts.alias("profile"))
        .withColumn("profile", F.transform("profile", to_share))
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int = CLUSTERS) -> DataFrame:
    """Assign each stay to one of at most ``max_clusters`` clusters and compute its ``distance`` to the centroid.

    Every iteration that reassigns a stay lowers the sum of squared distances, so the loop terminates.
    """
    profiles = materialize(profiles)
    main_class = F.col("profile")[0]["drug_class"]
    class_counts = (
        profiles.groupBy(main_class.alias("main_class"))
        .count()
        .orderBy(F.desc("count"), "main_class")
    )
    top_classes = nested_literal(
        [row["main_class"] for row in class_counts.take(max_clusters - 1)],
        "array<string>",
    )

    stays = _with_centroid_distances(
        profiles, F.array_position(top_classes, main_class)
    )
    nearest_cluster = F.array_position("squared", F.array_min("squared")) - 1
    while (
        stays.agg(F.avg((nearest_cluster != F.col("cluster")).cast("int"))).first()[0]
        or 0
    ) > CONVERGENCE_THRESHOLD:
        stays = _with_centroid_distances(stays, nearest_cluster)
    distance = F.sqrt(F.greatest(F.col("squared")[F.col("cluster")], F.lit(0.0)))
    return stays.select(
        "adms_id", "doses", "covid", "cluster", distance.alias("distance")
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, so the result is order-independent and cluster assignments are deterministic."""
    return F.zeroifnull(F.sum(value.cast("decimal(18,17)"))).cast("double")


def _with_centroid_distances(stays: DataFrame, assignment: Column) -> DataFrame:
    """Renumber the clusters in ``assignment`` from 0 and add each stay's ``squared`` distance to every centroid.

    Centroids are stored with one row per drug class, so a stay joins only to the classes it received.
    """
    cluster_sizes = dict(sorted(stays.groupBy(assignment).count().collect())) or {0: 1}
    cluster = (
        F.array_position(
            nested_literal(list(cluster_sizes), "array<long>"), assignment
        ).cast("int")
        - 1
    )
    stay_columns = ["adms_id", "doses", "covid", "cluster"]
    class_shares = stays.withColumn("cluster", cluster).select(
        *stay_columns, F.inline("profile")
    )

    share = F.col("share")
    cluster_ids = range(len(cluster_sizes))
    means = (
        _exact_sum(F.when(F.col("cluster") == i, share)) / size
        for i, size in enumerate(cluster_sizes.values())
    )
    centroids = LookupTable(
        class_shares.groupBy("drug_class").agg(F.array(*means).alias("means")),
        ["drug_class"],
    )
    squared_norms = centroids.table.agg(
        *(_exact_sum(F.col("means")[i] ** 2) for i in cluster_ids)
    ).first()
    squared_distances = (
        squared_norms[i] + _exact_sum(share * (share - 2 * F.col("means")[i]))
        for i in cluster_ids
    )
    profile = F.collect_list(F.struct("drug_class", "share")).alias("profile")
    return materialize(
        centroids.join_to(class_shares)
        .groupBy(*stay_columns)
        .agg(profile, F.array(*squared_distances).alias("squared"))
    )
