"""Queries that fit models to the transaction log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from settlebook.models import delay, failure, outliers, segments, traffic
from settlebook.queries.period import AS_OF, FORECAST_FROM, TRAIN_BEFORE
from settlebook.sources.inputs import read_transactions_and_payments, transactions


def adjusted_failure_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted effects of app, bank, device and hour on the odds of failure."""
    return failure.adjusted_failure_odds(transactions(spark, data_dir))


def failure_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier transactions and predict the failure probability of each recent one."""
    return failure.backtest_failure_risk(transactions(spark, data_dir), train_before)


def settlement_delay_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted and actual settlement time for each recent transaction."""
    return delay.backtest_settlement_delay(
        *read_transactions_and_payments(spark, data_dir), train_before
    )


def hourly_load_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_FROM,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return forecast and actual hourly traffic and failures, for one month by default."""
    return traffic.hourly_load_forecast(transactions(spark, data_dir), start, end)


def user_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster users into five segments by recency, frequency and spend."""
    return segments.user_behaviour_clusters(transactions(spark, data_dir), as_of)


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each transaction and its settlement deviate from the user's baseline."""
    return outliers.unusual_transaction_scores(
        *read_transactions_and_payments(spark, data_dir)
    )
