"""Predict a drug's therapeutic class from its name.

Generic names end in a stem that identifies the drug family, so the class is predicted by a weighted vote among
names that share a suffix. A name's own vote is always excluded (leave-one-out), so a prediction that differs
from the recorded class flags that record for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import upper_ascii
from wardlens.operators.joins import salted_join
from wardlens.sources.schemas import THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize

STEM_LENGTHS = range(2, 7)


def _weighted_mode(level: Column, weight: Column) -> Column:
    """Aggregate to the non-null level with the highest weight, breaking ties by ascending code point order."""
    return F.min(F.when(level.isNotNull(), F.struct(-weight, level.alias("level"))))[
        "level"
    ]


def get_known_classes(orders: DataFrame) -> DataFrame:
    """Return one row per trimmed, upper-cased drug name, with the most frequent class among its orders."""
    known_class = _weighted_mode(F.col(THERAPEUTIC_CLASS), F.col("orders"))
    return (
        orders.where(F.col("drug_name").isNotNull())
        .groupBy(upper_ascii(F.trim("drug_name")).alias("name_key"), THERAPEUTIC_CLASS)
        .agg(F.count("*").alias("orders"))
        .groupBy("name_key")
        .agg(F.sum("orders").alias("n_orders"), known_class.alias("known_class"))
    )


def _leave_one_out_mode(names: DataFrame) -> Column:
    """Return the most frequent class among the other names, as a fallback for names with no shared stem.

    Excluding a name's own vote can only promote the runner-up, so only the top two classes are needed.
    """
    class_counts = (
        names.where(F.col("known_class").isNotNull()).groupBy("known_class").count()
    )
    candidates = [F.lit(None).cast("struct<minus_votes: long, level: string>")]
    for level, count in class_counts.orderBy(F.desc("count"), "known_class").take(2):
        votes = count - F.col("known_class").eqNullSafe(level).cast("long")
        candidates.append(
            F.when(
                votes > 0,
                F.struct((-votes).alias("minus_votes"), F.lit(level).alias("level")),
            )
        )
    return F.array_min(F.array(*candidates))["level"]


def predict_classes(names: DataFrame) -> DataFrame:
    """Add the ``predicted_class`` of each ``name_key``, learned from the other names' ``known_class``."""
    first_word = F.substring_index("name_key", " ", 1)
    suffixes = F.array(
        first_word, *(F.right(first_word, F.lit(length)) for length in STEM_LENGTHS)
    )
    name_suffixes = names.select(
        "name_key", "known_class", F.explode(F.array_distinct(suffixes)).alias("ending")
    )
    votes = (
        name_suffixes.where(F.col("known_class").isNotNull())
        .groupBy("ending", F.col("known_class").alias("candidate"))
        .agg(F.count("*").alias("in_favour"))
        .withColumn("voters", F.sum("in_favour").over(Window.partitionBy("ending")))
    )
    candidate_votes = F.col("in_favour") - F.col("candidate").eqNullSafe(
        F.col("known_class")
    ).cast("int")
    total_votes = F.col("voters") - F.col("known_class").isNotNull().cast("int")
    # Squaring favours suffixes dominated by one class. Summing as decimals makes the result order-independent.
    support = (candidate_votes / (total_votes + 1)) ** 2
    predictions = (
        salted_join(name_suffixes, votes, ["ending"], "inner")
        .where(candidate_votes > 0)
        .groupBy("name_key", "candidate")
        .agg(F.sum(support.cast("decimal(18,15)")).alias("support"))
        .groupBy("name_key")
        .agg(
            _weighted_mode(F.col("candidate"), F.col("support")).alias(
                "predicted_class"
            )
        )
    )
    joined = names.join(predictions, "name_key", "left")
    return joined.withColumn(
        "predicted_class", F.coalesce("predicted_class", _leave_one_out_mode(names))
    )


def drug_class_from_name(orders: DataFrame) -> DataFrame:
    """Return each drug name with its recorded and predicted class; ``final_class`` prefers the recorded one."""
    names = predict_classes(materialize(get_known_classes(orders)))
    return names.withColumn("final_class", F.coalesce("known_class", "predicted_class"))
