"""Logistic regression models for payment failure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from settlebook.functions.rules import failed, first_match
from settlebook.functions.times import hour_label, local_time_literal
from settlebook.models.additive import (
    LOG_LOSS,
    AdditiveModel,
    count_cells,
    fit_additive,
    sigmoid,
)
from settlebook.operators.failures import amount_band

ODDS_DIMENSIONS = ("upi_app", "bank", "device_type", "hour")
RISK_DIMENSIONS = (*ODDS_DIMENSIONS, "amount_band")
ODDS_RIDGE = 0.0005
# Prior strength of the risk model, in rows. Smaller training sets are regularised more heavily.
RISK_PRIOR_ROWS = 10
_MIN_RIDGE = 1e-6


def adjusted_failure_odds(
    transactions: DataFrame,
    dimensions: Sequence[str] = ODDS_DIMENSIONS,
    ridge: float = ODDS_RIDGE,
) -> DataFrame:
    """Estimate each segment's failure odds ratio, controlling for the other dimensions.

    Unlike a raw failure rate, an app's odds ratio is not confounded by its users' banks.
    """
    cells = count_cells(_with_features(transactions), dimensions, _is_failed())
    model = fit_additive(cells, LOG_LOSS, ridge, tolerance=1e-6)
    weight = first_match(
        (col("dimension") == name, model.weight(name, col("segment")))
        for name in dimensions
    )
    return (
        cells.unpivot(["outcome", "count"], list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("count").alias("total"),
            F.sum(col("count") * col("outcome").cast("int")).alias("failed"),
        )
        .withColumn("odds_ratio", exp(weight))
    )


def fit_failure_risk(transactions: DataFrame) -> AdditiveModel:
    """Fit a logistic model of failure on app, bank, device, hour and amount band."""
    cells = count_cells(_with_features(transactions), RISK_DIMENSIONS, _is_failed())
    n_rows = cells.agg(F.sum("count")).first()[0] or 1
    return fit_additive(
        cells, LOG_LOSS, max(RISK_PRIOR_ROWS / n_rows, _MIN_RIDGE), tolerance=1e-2
    )


def with_failure_probability(
    transactions: DataFrame, model: AdditiveModel
) -> DataFrame:
    """Add each transaction's failure probability. This is a projection, so it works on streams."""
    probability = sigmoid(model.score()).alias("failure_probability")
    return _with_features(transactions).select(*transactions.columns, probability)


def backtest_failure_risk(transactions: DataFrame, train_before: datetime) -> DataFrame:
    """Train on rows before ``train_before``; return outcomes and predictions from then on."""
    is_training = col("created_at") < local_time_literal(train_before)
    model = fit_failure_risk(transactions.filter(is_training))
    return with_failure_probability(transactions.filter(~is_training), model).select(
        "transaction_id", _is_failed().alias("is_failed"), "failure_probability"
    )


def _is_failed() -> Column:
    return failed().eqNullSafe(True)


def _with_features(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {
            "hour": hour_label(col("created_at")),
            "amount_band": amount_band().cast("string"),
        }
    )
