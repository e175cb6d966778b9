"""Cluster rows on write so that lookups by key or date avoid a full scan.

A cluster key is an integer expression shared by rows that are read together. Files are sorted by the key's
bucket, so Parquet statistics let a scan skip every page that contains none of the requested buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
NUM_BUCKETS = 16_384

_KEYS_PER_BUCKET_BITS = 8


def date_cluster_key(date_col: str) -> Column:
    """Return a day-level cluster key for a date or timestamp column."""
    return F.unix_date(F.to_date(date_col))


def integer_cluster_key(key_col: str) -> Column:
    """Return a cluster key that groups adjacent integer keys, since IDs issued together are updated together."""
    return F.shiftright(key_col, _KEYS_PER_BUCKET_BITS)


def _bucket(cluster_key: Column) -> Column:
    return F.pmod(F.zeroifnull(cluster_key), F.lit(NUM_BUCKETS)).cast("int")


def cluster_by_bucket(df: DataFrame, cluster_key: Column) -> DataFrame:
    """Add the ``BUCKET`` column, then rebalance and sort partitions by it for writing."""
    return (
        df.withColumn(BUCKET, _bucket(cluster_key))
        .hint("rebalance", BUCKET)
        .sortWithinPartitions(BUCKET)
    )


def filter_matching_buckets(
    clustered_df: DataFrame, lookup_df: DataFrame, cluster_key: Column
) -> DataFrame:
    """Filter the output of ``cluster_by_bucket`` to the buckets that ``cluster_key`` yields for ``lookup_df``."""
    buckets = [
        str(bucket)
        for (bucket,) in lookup_df.select(_bucket(cluster_key)).distinct().collect()
    ]
    return clustered_df.where(f"{BUCKET} IN ({', '.join(buckets) or 'NULL'})")
