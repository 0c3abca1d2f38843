"""Queries that detect duplicate charges in the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import duplicates, idempotency
from settlebook.sources.inputs import read_transactions_and_payments, transactions


def suspected_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that repeat the same user and amount within five minutes."""
    return duplicates.suspected_duplicates(transactions(spark, data_dir))


def suspected_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions that repeat the same user and amount within five minutes."""
    return duplicates.suspected_duplicate_count(transactions(spark, data_dir))


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction pairs with the same user and amount less than five minutes apart."""
    return duplicates.duplicate_pairs(transactions(spark, data_dir), unique_ids=True)


def duplicate_charge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive duplicates into incidents, with the amount actually double-charged."""
    return duplicates.duplicate_charge_clusters(
        *read_transactions_and_payments(spark, data_dir)
    )


def retry_rate_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry rate by transaction status and settlement delay category."""
    return duplicates.retry_rate_by_delay(
        *read_transactions_and_payments(spark, data_dir)
    )


def idempotency_key_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that idempotency keys with a five-minute TTL would have blocked."""
    return idempotency.replay_idempotency_keys(transactions(spark, data_dir))
