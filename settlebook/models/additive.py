"""Ridge regression with one weight per segment of a few categorical dimensions.

Rows are first aggregated to counts per combination of segments and outcome. Newton steps are then
solved by conjugate gradients, where each Hessian-vector product is one Spark aggregation over
those counts. The full Hessian is never materialised, so any number of segments can be fitted. Only
the block for the largest segments is built, as a preconditioner: it captures the collinearity of
the one-hot features, on which L-BFGS needs dozens of passes and stalls near six digits of precision.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    tanh,
    try_element_at,
    when,
    zeroifnull,
)

from settlebook.cluster.scratch import checkpoint

# The preconditioner uses the exact Hessian block for this many weights and the diagonal otherwise.
_MAX_COUPLED_WEIGHTS = 128
_MAX_STEPS = 100

LinearOperator = Callable[[np.ndarray], np.ndarray]


def sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


@dataclass(frozen=True)
class Loss:
    """A loss function for ``fit_additive``.

    ``derivatives`` returns the first and second derivatives with respect to the score, and
    ``start`` maps the mean outcome to the initial intercept.
    """

    derivatives: Callable[[Column, Column], tuple[Column, Column]]
    start: Callable[[float], float]


def _log_loss_derivatives(score: Column, outcome: Column) -> tuple[Column, Column]:
    probability = sigmoid(score)
    return probability - outcome, probability * (1 - probability)


def _log_cosh_derivatives(score: Column, outcome: Column) -> tuple[Column, Column]:
    slope = tanh(score - outcome)
    return slope, 1 - slope * slope


# For binary (0/1) outcomes; the score is the log-odds.
LOG_LOSS = Loss(
    _log_loss_derivatives, lambda rate: math.log((rate + 1e-6) / (1 - rate + 1e-6))
)
# Log-cosh loss: a smooth approximation of absolute error that is robust to outliers.
ROBUST_LOSS = Loss(_log_cosh_derivatives, lambda mean: mean)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one weight per segment of each dimension. Null is its own segment."""

    intercept: float
    weights: Mapping[str, Mapping[str | None, float]]

    def weight(self, dimension: str, segment: Column) -> Column:
        """Return the segment's weight, or zero if it was not seen in training."""
        return _lookup_segment(segment, self.weights[dimension], "double")

    def score(self) -> Column:
        """Return the linear predictor. Requires a column for each dimension."""
        return sum(
            (self.weight(name, col(name)) for name in self.weights), lit(self.intercept)
        )


def count_cells(df: DataFrame, dimensions: Sequence[str], outcome: Column) -> DataFrame:
    """Compute sufficient statistics: a ``count`` per combination of segments and ``outcome``."""
    return checkpoint(
        df.groupBy(*dimensions, outcome.cast("double").alias("outcome")).count()
    )


def fit_additive(
    cells: DataFrame, loss: Loss, ridge: float, tolerance: float
) -> AdditiveModel:
    """Minimise mean loss plus ``ridge`` times the squared weights; the intercept is unpenalised."""
    dimensions = cells.drop("outcome", "count").columns
    outcome, count = col("outcome"), col("count")
    # Sort largest first, for the preconditioner and because Spark map lookups are linear scans.
    segment_stats = (
        cells.unpivot(["outcome", "count"], dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.sum(count).alias("rows"),
            F.sum(outcome * count).alias("total"),
            F.min(outcome).alias("least"),
            F.max(outcome).alias("most"),
        )
        .orderBy(desc("rows"), "dimension", "segment")
        .collect()
    )
    index_maps = {name: {} for name in dimensions}
    for index, row in enumerate(segment_stats, 1):
        index_maps[row.dimension][row.segment] = index

    weights = np.zeros(len(segment_stats) + 1)
    if segment_stats:
        total_count = sum(row.rows for row in segment_stats)
        weights[0] = loss.start(sum(row.total for row in segment_stats) / total_count)
        if min(row.least for row in segment_stats) < max(
            row.most for row in segment_stats
        ):
            indices = [
                _lookup_segment(col(name), index_maps[name], "int")
                for name in dimensions
            ]
            active = array(lit(0), *indices)
            share = count / (total_count / len(dimensions))
            design = checkpoint(
                cells.select(active.alias("active"), outcome, share.alias("share"))
            )
            weights = _minimise(design, weights, loss, ridge, tolerance)
    fitted = weights.tolist()
    return AdditiveModel(
        fitted[0],
        {
            name: {key: fitted[i] for key, i in lookup.items()}
            for name, lookup in index_maps.items()
        },
    )


def _minimise(
    design: DataFrame, weights: np.ndarray, loss: Loss, ridge: float, tolerance: float
) -> np.ndarray:
    penalty = np.full(len(weights), 2 * ridge)
    penalty[0] = 0
    slope, curvature = loss.derivatives(col("score"), col("outcome"))
    for _ in range(_MAX_STEPS):
        scored = design.withColumn("score", _sum_active_weights(weights)).withColumns(
            {"slope": slope * col("share"), "curvature": curvature * col("share")}
        )
        gradient, preconditioner = _gradient_and_preconditioner(scored, penalty)
        hessian = partial(_hessian_vector_product, scored, penalty)
        step = _conjugate_gradients(
            hessian, preconditioner, gradient + penalty * weights
        )
        step_norm = np.abs(step).max()
        # Damp large steps, since a full Newton step can overshoot far from the optimum.
        weights = weights - (
            step if step_norm <= 1 else step * math.log1p(step_norm) / step_norm
        )
        if step_norm < tolerance:
            return weights
    raise RuntimeError(f"the fit did not converge in {_MAX_STEPS} steps")


def _conjugate_gradients(
    matvec: LinearOperator, preconditioner: LinearOperator, rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner(rhs)
    error = residual @ direction
    # Far from the optimum, an approximate Newton step works as well as an exact one.
    error_threshold = error * np.clip(error, 1e-10, 1e-2)
    while error > error_threshold:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = preconditioner(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution


def _gradient_and_preconditioner(
    cells: DataFrame, penalty: np.ndarray
) -> tuple[np.ndarray, LinearOperator]:
    """Compute the loss gradient and the preconditioner in a single aggregation.

    Collects one row per weight, plus at most ``_MAX_COUPLED_WEIGHTS ** 2`` off-diagonal entries.
    """
    sums = (
        cells.withColumn("row", explode("active"))
        .withColumn("column", explode("active"))
        .filter(
            (col("row") == col("column"))
            | (greatest("row", "column") < _MAX_COUPLED_WEIGHTS)
        )
        .groupBy("row", "column")
        .agg(F.sum("slope"), F.sum("curvature"))
    )
    rows, columns, slopes, curvatures = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    gradient = np.bincount(rows, slopes * (rows == columns))
    diagonal = np.bincount(rows, curvatures * (rows == columns)) + penalty
    block = np.diag(penalty[:_MAX_COUPLED_WEIGHTS])
    in_block = rows < _MAX_COUPLED_WEIGHTS
    block[rows[in_block], columns[in_block]] += curvatures[in_block]

    def preconditioner(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.linalg.solve(block, vector[:_MAX_COUPLED_WEIGHTS]),
            (vector / diagonal)[_MAX_COUPLED_WEIGHTS:],
        )

    return gradient, preconditioner


def _hessian_vector_product(
    cells: DataFrame, penalty: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    terms = cells.withColumn("term", col("curvature") * _sum_active_weights(vector))
    sums = (
        terms.select(explode("active").alias("row"), "term").groupBy("row").sum("term")
    )
    rows, products = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(rows, products) + penalty * vector


def _sum_active_weights(vector: np.ndarray) -> Column:
    values = _collection_literal(vector.tolist(), "array<double>")
    return aggregate("active", lit(0.0), lambda acc, index: acc + values[index])


def _lookup_segment(
    segment: Column, values: Mapping[str | None, float], value_type: str
) -> Column:
    """Look up the segment in ``values``, defaulting to zero."""
    non_null = {name: value for name, value in values.items() if name is not None}
    matched = try_element_at(
        _collection_literal(non_null, f"map<string, {value_type}>"), segment
    )
    return zeroifnull(when(segment.isNull(), values.get(None)).otherwise(matched))


def _collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or mapping as a single literal; ``lit`` would create one per entry."""
    return from_json(lit(json.dumps(value)), data_type)
