"""Regression model for settlement delay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, floor, greatest, lit, log1p, when

from settlebook.cluster.scratch import spill
from settlebook.functions.rules import settlement_interval
from settlebook.functions.times import (
    hour_label,
    interval_to_seconds,
    local_time_literal,
)
from settlebook.models.additive import (
    ROBUST_LOSS,
    AdditiveModel,
    count_cells,
    fit_additive,
)
from settlebook.operators.records import build_settlement_records

DIMENSIONS = ("bank", "upi_app", "hour")
RIDGE = 0.0005


def with_first_settlement(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``actual_seconds`` to each transaction's first payment at or after ``created_at``."""
    settled_at = F.min(
        when(col("processed_at") >= col("created_at"), col("processed_at"))
    )
    return (
        build_settlement_records(transactions, payments)
        .groupBy("transaction_id", "created_at", "bank", "upi_app")
        .agg(settled_at.alias("processed_at"))
        .withColumn("actual_seconds", interval_to_seconds(settlement_interval()))
    )


def fit_delay_model(settled: DataFrame) -> AdditiveModel:
    """Fit multiplicative bank, app and hour effects to settled rows of ``with_first_settlement``.

    Uses a robust loss to estimate the typical delay, not the mean, as a few settlements take weeks.
    """
    # Round the log delay to 0.1 so the number of cells is independent of the row count.
    outcome = floor(log1p("actual_seconds") * 10 + 0.5) / 10
    cells = count_cells(
        _with_hour(settled.filter(outcome.isNotNull())), DIMENSIONS, outcome
    )
    return fit_additive(cells, ROBUST_LOSS, RIDGE, tolerance=1e-2)


def with_predicted_delay(transactions: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add each transaction's predicted delay. This is a projection, so it works on streams."""
    seconds = greatest(expm1(model.score()), lit(0.0)).alias("predicted_seconds")
    return _with_hour(transactions).select(*transactions.columns, seconds)


def backtest_settlement_delay(
    transactions: DataFrame, payments: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on transactions settled before ``train_before``; score those created at or after it."""
    delays = spill(with_first_settlement(transactions, payments))
    cutoff = local_time_literal(train_before)
    model = fit_delay_model(delays.filter(col("processed_at") < cutoff))
    predictions = with_predicted_delay(
        delays.filter(col("created_at") >= cutoff), model
    )
    return predictions.select("transaction_id", "actual_seconds", "predicted_seconds")


def _with_hour(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("hour", hour_label(col("created_at")))
