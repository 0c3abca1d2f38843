"""Alerts on failed settlements of successful transactions, however far apart the two arrive."""

from __future__ import annotations

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from settlebook.cluster.scratch import ScratchDir
from settlebook.functions import rules
from settlebook.operators.records import JOIN_KEY, inner_join_payments
from settlebook.scaling.skew import salted_join
from settlebook.schema import AMOUNT, TIME
from settlebook.sources.commits import AppendTable, KeyedTable
from settlebook.streaming.job import StreamJob

_FAILURE_DDL = f"payment_id string, transaction_id string, processed_at {TIME}"
_ALERT_DDL = (
    f"payment_id string, transaction_id string, user_id string, amount {AMOUNT},"
    f" upi_app string, bank string, created_at {TIME}, processed_at {TIME}, alert_level string"
)


class ConflictAlerts(StreamJob):
    """Appends one alert for each failed payment of a successful transaction.

    The lookup of a payment's transaction has no time bound, so the query's state store serves as an
    index with one entry per id. State is kept on disk in RocksDB, where a batch costs one lookup
    per id. Payment rows bypass the state store. Only those with an unknown transaction are
    buffered, in a table that each batch updates incrementally. A stream-stream join would retain
    every payment and send all payments of a transaction to one task, so a salted join is used
    instead.
    """

    settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting_payments", _FAILURE_DDL, ["payment_id"]
        )
        self.alerts = AppendTable(spark, f"{folder}/alerts", _ALERT_DDL)

    def prepare(self, transactions: DataFrame, payments: DataFrame) -> DataFrame:
        details = struct("user_id", "amount", "upi_app", "bank", "created_at")
        txn_updates = transactions.select(
            JOIN_KEY,
            lit(True).alias("is_known"),
            when(rules.succeeded(), details).alias("success"),
        )
        failures = payments.filter(rules.payment_failed() & col(JOIN_KEY).isNotNull())
        # A failure updates its transaction's state entry, so that entry is emitted in the batch.
        failure_updates = failures.select(JOIN_KEY, lit(True).alias("has_failure"))
        txn_state = (
            txn_updates.unionByName(failure_updates, allowMissingColumns=True)
            .groupBy(JOIN_KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("is_known", "success", "has_failure")
                ]
            )
            .filter("is_known AND has_failure")
        )
        failure_events = failures.select(JOIN_KEY, "payment_id", "processed_at")
        return txn_state.unionByName(failure_events, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            batch_df, pending = scratch.spill(batch_df), self.waiting.read(batch_id - 1)
            known_txns = batch_df.filter("is_known")
            incoming = batch_df.filter(col("is_known").isNull()).select(pending.columns)
            resolved = scratch.spill(
                salted_join(
                    pending, known_txns.select(JOIN_KEY), [JOIN_KEY], "left_semi"
                )
            )
            unmatched = salted_join(
                incoming, known_txns.select(JOIN_KEY), [JOIN_KEY], "left_anti"
            )
            self.waiting.upsert(unmatched, batch_id, resolved)

            successes = known_txns.filter(col("success").isNotNull()).select(
                JOIN_KEY, "success.*"
            )
            conflicts = inner_join_payments(successes, incoming.unionByName(resolved))
            alerts = conflicts.withColumn("alert_level", lit(rules.CONFLICT_ALERT))
            self.alerts.append(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
