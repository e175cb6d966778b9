"""Mix sources to target weights by Poisson resampling, using only DataFrame operations.

Each source gets the sampling rate needed to reach its target share. Each document's copy count is then drawn from
a Poisson distribution with that mean, so no ranking or coordination is needed, and a source of any size is
distributed across all tasks. Draws and the final order are derived from hashes, so reruns and task retries
after executor loss produce the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import count_at_most
from wardlens.functions.probability import chi_square_tail
from wardlens.llm.documents import DOCUMENT_KEY, document_key
from wardlens.llm.tasks import sanitize_text
from wardlens.operators.joins import LookupTable, join_null_safe
from wardlens.operators.ordered import number_rows
from wardlens.operators.reshape import constant_table
from wardlens.operators.skew import repartition_for_fanout, get_shuffle_partitions
from wardlens.sources.scratch import materialize

# Maximum number of copies of a document generated by one task.
COPIES_PER_TASK = 1024

_UNIFORM_BITS = 53


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the text size (``n_bytes``), ``target_share`` and sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights``, and unlisted sources get zero. Without ``weights`` they are proportional
    to ``n_bytes ** (1 / temperature)``, which upsamples small sources. The mix is ``epochs`` times the corpus size.
    Null is treated as a regular source. A source with no text has its share redistributed to the others.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not 0 <= weight < float("inf") for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and the epochs and weights finite and not negative"
        )
    sizes = documents.groupBy(F.col("source").cast("string").alias("source"))
    sizes = sizes.agg(F.sum(F.octet_length(sanitize_text())).alias("n_bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_bytes", 1 / temperature))
    else:
        weight_table = constant_table(
            documents.sparkSession, "source string, weight double", weights.items()
        )
        weighted = join_null_safe(sizes, weight_table, ["source"])
    weighted = materialize(
        weighted.withColumn(
            "weight", F.zeroifnull(F.when(F.col("n_bytes") > 0, F.col("weight")))
        )
    )
    total_bytes, total_weight = weighted.agg(
        F.zeroifnull(F.sum("n_bytes")), F.zeroifnull(F.sum("weight"))
    ).first()
    share = F.zeroifnull(F.try_divide("weight", F.lit(total_weight)))
    rate = F.zeroifnull(F.try_divide(share * float(epochs * total_bytes), "n_bytes"))
    return weighted.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson draw with its source's ``rate`` as the mean, and shuffle the result.

    Adds ``copy`` (zero-based) and ``shuffle_key`` (0 to 1). The result is sorted by ``shuffle_key`` within and across
    partitions. Two keys collide with probability ``2 ** -53``; both rows are then kept, adjacent in either order.
    Sources missing from ``rates`` are dropped. Every row is sampled independently, including rows with null or
    duplicate ids and null, empty or very long text. All input columns are preserved, except that existing ``copy``
    and ``shuffle_key`` columns are replaced. Empty input produces an empty result.
    """
    # Alias the input columns to avoid name collisions with intermediate columns.
    aliases = {name: f"column_{index}" for index, name in enumerate(documents.columns)}
    df = documents.select(*document_key(), F.col("source").cast("string"), "*")
    df = _with_occurrence_index(df.toDF(*DOCUMENT_KEY, "source", *aliases.values()))

    row_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY, "occurrence")
    n_copies = F.col("fewest") + count_at_most(F.col("cumulative"), _uniform(row_hash))
    with_counts = LookupTable(_build_poisson_cdf_tables(rates), ["source"]).join_to(
        df, "inner"
    )
    with_counts = with_counts.select(
        *aliases.values(), row_hash.alias("identity"), n_copies.alias("copies")
    )

    chunk_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_TASK)),
    )
    chunks = with_counts.withColumn("first_copy", F.explode(chunk_starts))
    if not rates.where(F.col("rate") > COPIES_PER_TASK).isEmpty():
        chunks = repartition_for_fanout(chunks, "identity", "first_copy")
    last_copy = F.least(F.col("first_copy") + COPIES_PER_TASK, "copies") - 1
    replicated = chunks.withColumn(
        "copy", F.explode(F.sequence("first_copy", last_copy))
    )

    new_cols = {
        "copy": F.col("copy"),
        "shuffle_key": _uniform(F.xxhash64("identity", "copy")),
    }
    output_cols = {
        name: F.col(alias)
        for name, alias in aliases.items()
        if name.lower() not in new_cols
    } | new_cols
    mixed = replicated.select(
        [column.alias(name) for name, column in output_cols.items()]
    )
    n_partitions = get_shuffle_partitions(documents)
    # The keys are uniform, so range boundaries are known without the sampling pass of a global sort.
    return mixed.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")


def _uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF, starting at ``fewest`` copies. The truncated tails are below 2 ** -53."""
    rate = F.col("rate")
    half_width = 9 * F.sqrt("rate") + 20
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    # At most k events occur exactly when the waiting time for event k + 1, a chi-square variable, exceeds the interval.
    cdf = F.transform(
        counts, lambda count: chi_square_tail(2.0 * rate, 2 * (count + 1))
    )
    return rates.where(rate > 0).select(
        "source", counts[0].alias("fewest"), cdf.alias("cumulative")
    )


def _with_occurrence_index(df: DataFrame) -> DataFrame:
    """Number rows with the same id and text, which would otherwise get the same copy count and shuffle keys."""
    duplicate_ids = LookupTable(
        df.groupBy("doc_id").count().where("count > 1").select("doc_id"), ["doc_id"]
    )
    first_occurrence = F.lit(1).cast("long")
    if duplicate_ids.table.isEmpty():
        return df.withColumn("occurrence", first_occurrence)
    sort_cols = {
        "content": F.xxhash64(F.struct(*df.columns).cast("string")),
        "position": F.monotonically_increasing_id(),
    }
    duplicates = materialize(
        duplicate_ids.join_to(df, "left_semi").withColumns(sort_cols)
    )
    numbered = number_rows(
        duplicates, "occurrence", list(sort_cols), DOCUMENT_KEY
    ).drop(*sort_cols)
    return (
        duplicate_ids.join_to(df, "left_anti")
        .withColumn("occurrence", first_occurrence)
        .unionByName(numbered)
    )
