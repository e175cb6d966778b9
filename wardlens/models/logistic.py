"""Ridge logistic regression by Newton's method with conjugate gradients (Newton-CG).

The full Hessian is never formed. Each Hessian-vector product is one aggregation over the distinct covariate patterns,
so the driver holds only vectors with one entry per term, regardless of cardinality. A fixed-size Hessian block for
the most frequent terms acts as a preconditioner, which limits the number of aggregations on unscaled indicators.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import count_at_most, nested_literal
from wardlens.sources.scratch import materialize

MAX_STEPS = 100
BLOCK_TERMS = 256

# Newton's method converges quadratically, so the error after a step smaller than this is negligible.
_STEP_TOLERANCE = 1e-5
# The conjugate gradient solver stops once the residual norm falls to this fraction of its initial value.
_CG_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients for an intercept, the ``numeric`` columns, and the categorical levels indexed by ``levels``."""

    numeric: Sequence[str]
    levels: dict[str, dict[str | None, int]]
    coefficients: np.ndarray

    def terms(self) -> list[Column]:
        """Return an ``(index, value)`` struct for the intercept and each column. Unseen levels have a null index."""
        terms = [(F.lit(0), F.lit(1.0))]
        terms += [
            (F.lit(index), F.col(name)) for index, name in enumerate(self.numeric, 1)
        ]
        terms += [
            (_level_index(F.col(name).cast("string"), indices), F.lit(1.0))
            for name, indices in self.levels.items()
        ]
        return [
            F.struct(index.alias("index"), value.cast("double").alias("value"))
            for index, value in terms
        ]

    def probability(self) -> Column:
        """Return the predicted probability of the outcome for a row with the model's feature columns."""
        return 1 / (1 + F.exp(-_weighted_sum(self.terms(), self.coefficients)))


def fit_logistic(
    df: DataFrame,
    outcome: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    *,
    penalty: float = 1.0,
) -> LogisticModel | None:
    """Minimise the negative log-likelihood plus ``penalty / 2`` times the sum of squared coefficients.

    The intercept is not penalised and features are not scaled. Categorical columns are one-hot encoded,
    including null and rare levels. Numeric columns must not be null. Returns ``None`` unless both outcome
    classes are present.
    """
    patterns = materialize(
        df.groupBy(*numeric, *categorical).agg(
            F.count(outcome).alias("trials"), F.count_if(outcome).alias("events")
        )
    )
    trials, events = patterns.agg(F.sum("trials"), F.sum("events")).first()
    if not events or events == trials:
        return None

    level_counts = (
        patterns.select("trials", *(F.col(name).cast("string") for name in categorical))
        .unpivot("trials", None, "name", "level")
        .groupBy("name", "level")
        .agg(F.sum("trials").alias("trials"))
    )
    levels_by_frequency = sorted(
        level_counts.collect(), key=lambda row: (-row["trials"], repr(row))
    )
    levels = {name: {} for name in categorical}
    for index, row in enumerate(levels_by_frequency, 1 + len(numeric)):
        levels[row["name"]][row["level"]] = index

    initial_coefficients = np.zeros(1 + len(numeric) + len(levels_by_frequency))
    initial_coefficients[0] = np.log(events / (trials - events))
    return _minimise(
        patterns, LogisticModel(numeric, levels, initial_coefficients), penalty
    )


def _level_index(level: Column, indices: dict[str | None, int]) -> Column:
    names = sorted(name for name in indices if name is not None)
    known_levels = nested_literal(names, "array<string>")
    position = count_at_most(known_levels, level) - 1
    index = F.get(
        nested_literal([indices[name] for name in names], "array<int>"), position
    )
    return F.when(level.isNull(), indices.get(None)).when(
        F.get(known_levels, position) == level, index
    )


def _weighted_sum(terms: Sequence[Column], weights: np.ndarray) -> Column:
    weight_array = nested_literal(weights.tolist(), "array<double>")
    return sum(
        F.zeroifnull(weight_array[term["index"]] * term["value"]) for term in terms
    )


def _minimise(
    patterns: DataFrame, model: LogisticModel, penalty: float
) -> LogisticModel:
    terms = [
        term.alias(f"term_{position}") for position, term in enumerate(model.terms())
    ]
    design = materialize(patterns.select("trials", "events", *terms))
    coefficients = model.coefficients
    ridge = np.r_[0.0, np.full(len(model.coefficients) - 1, penalty)]
    best_loss, step = np.inf, np.zeros_like(ridge)
    for _ in range(MAX_STEPS):
        objective = _Objective(design, coefficients, ridge)
        if objective.loss > best_loss * (1 + 1e-9):
            step = step / 2
            coefficients = coefficients - step
            continue
        best_loss = objective.loss
        step = _conjugate_gradients(
            objective.hessian_times, objective.precondition, -objective.gradient
        )
        coefficients = coefficients + step
        if np.abs(step).max() < _STEP_TOLERANCE:
            return replace(model, coefficients=coefficients)
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_STEPS} steps")


class _Objective:
    """The penalised loss and its derivatives, evaluated at the given coefficients."""

    def __init__(
        self, design: DataFrame, coefficients: np.ndarray, ridge: np.ndarray
    ) -> None:
        log_odds = F.col("log_odds")
        trials = F.col("trials")
        events = F.col("events")
        probability = 1 / (1 + F.exp(-log_odds))
        pattern_stats = {
            "loss": trials
            * (F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds))))
            - events * log_odds,
            "slope": trials * probability - events,
            "curvature": trials * probability * (1 - probability),
        }
        self._ridge = ridge
        self._terms = [F.col(name) for name in design.drop("trials", "events").columns]
        self._patterns = design.withColumn(
            "log_odds", _weighted_sum(self._terms, coefficients)
        ).withColumns(pattern_stats)

        # The intercept's value is 1, so its row of the outer product yields the loss and the gradient. Since
        # x**2 == x for indicators, it also yields the Hessian diagonal outside the block.
        row = F.col("row.index")
        column = F.col("column.index")
        block_size = min(len(coefficients), BLOCK_TERMS)
        sums = (
            self._patterns.withColumn("row", F.explode(F.array(*self._terms)))
            .withColumn("column", F.explode(F.array(*self._terms)))
            .where((row == 0) | ((row <= column) & (column < block_size)))
            .groupBy(row, column)
            .agg(
                *(
                    F.sum(F.col(name) * F.col("row.value") * F.col("column.value"))
                    for name in pattern_stats
                )
            )
        )
        intercept_row = np.zeros((len(pattern_stats), len(coefficients)))
        hessian_block = np.zeros((block_size, block_size))
        for i, j, *values in sums.collect():
            if i == 0:
                intercept_row[:, j] = values
            if j < block_size:
                hessian_block[i, j] = hessian_block[j, i] = values[-1]
        self.loss = intercept_row[0, 0] + ridge @ coefficients**2 / 2
        self.gradient = intercept_row[1] + ridge * coefficients
        self._block = hessian_block + np.diag(ridge[:block_size])
        self._diagonal = (np.abs(intercept_row[2]) + ridge)[block_size:]

    def hessian_times(self, vector: np.ndarray) -> np.ndarray:
        weighted_dot = (F.col("curvature") * _weighted_sum(self._terms, vector)).alias(
            "along"
        )
        grouped = self._patterns.select(
            weighted_dot, F.inline(F.array(*self._terms))
        ).groupBy("index")
        product = self._ridge * vector
        for index, total in grouped.agg(
            F.sum(F.col("along") * F.col("value"))
        ).collect():
            product[index] += total
        return product

    def precondition(self, vector: np.ndarray) -> np.ndarray:
        block_size = len(self._block)
        return np.r_[
            np.linalg.solve(self._block, vector[:block_size]),
            vector[block_size:] / self._diagonal,
        ]


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by preconditioned conjugate gradients. The operator must be positive definite."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    squared_norm = initial_squared_norm = residual @ direction
    while squared_norm > _CG_TOLERANCE**2 * initial_squared_norm:
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = precondition(residual)
        squared_norm, previous_squared_norm = (
            residual @ preconditioned_residual,
            squared_norm,
        )
        direction = (
            preconditioned_residual + squared_norm / previous_squared_norm * direction
        )
    return solution
