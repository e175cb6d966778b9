"""Tail probabilities for significance tests, evaluated on aggregated data with one row per test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark SQL has no incomplete gamma function, but Apache Commons Math ships with every Spark install.
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"

# Rank ordering counts reach 1e28 for two samples of 49, which overflows a long and loses precision as a double.
_LARGE_COUNT_TYPE = "decimal(38,0)"


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail probability ``P(X >= statistic)`` of the chi-square distribution."""
    shape = degrees_of_freedom / 2.0
    x = statistic / 2.0
    p_value = F.reflect(F.lit(_GAMMA_CLASS), F.lit("regularizedGammaQ"), shape, x).cast(
        "double"
    )
    return F.when(shape.isNotNull() & x.isNotNull(), p_value)


def two_sided_normal_tail(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(z * z, F.lit(1))


def exact_rank_sum_tail(n1: Column, n2: Column, u: Column) -> Column:
    """Return the exact two-sided p-value of the Mann-Whitney ``u`` for two small samples without ties.

    The number of rank orderings with ``U = k`` is the coefficient of ``q^k`` in the Gaussian binomial
    coefficient, the product over ``i = 1..m`` of ``(1 - q^(n+i)) / (1 - q^i)``. Expanding each ``1 / (1 - q^i)`` as
    ``(1 + q^i)(1 + q^2i)(1 + q^4i)...`` reduces every factor to a shift-and-add on the coefficient array.
    """
    m = F.least(n1, n2).cast("int")
    n = F.greatest(n1, n2).cast("int")
    tail_end = F.least(u, m * n - u).cast("int")
    ranks = F.sequence(F.lit(1), m)

    def make_factor(shift: Column, sign: int) -> Column:
        return F.struct(shift.alias("shift"), F.lit(sign).alias("sign"))

    def expand_factors(i: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.ceil(F.log2(tail_end + 1)).cast("int"))
        divisor_factors = F.transform(
            exponents, lambda j: make_factor((i * F.pow(2, j)).cast("int"), 1)
        )
        return F.array_prepend(divisor_factors, make_factor(n + i, -1))

    def multiply(counts: Column, factor: Column) -> Column:
        def update_coefficient(count: Column, k: Column) -> Column:
            shifted = F.zeroifnull(F.get(counts, k - factor["shift"]))
            return F.when(factor["sign"] > 0, count + shifted).otherwise(
                count - shifted
            )

        return F.when(factor["shift"] > tail_end, counts).otherwise(
            F.transform(counts, update_coefficient)
        )

    unit_polynomial = F.array_prepend(F.array_repeat(F.lit(0), tail_end), 1).cast(
        f"array<{_LARGE_COUNT_TYPE}>"
    )
    counts = F.aggregate(
        F.flatten(F.transform(ranks, expand_factors)), unit_polynomial, multiply
    )
    tail_count = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
    total_count = F.aggregate(ranks, F.lit(1.0), lambda acc, i: acc * (n + i) / i)
    return F.least(2 * tail_count / total_count, F.lit(1.0))
