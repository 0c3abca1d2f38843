"""Streaming transaction monitoring: duplicate charges and hourly failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from settlebook.functions.numbers import MONEY_TYPE, sum_money
from settlebook.functions.rules import DUPLICATE_WINDOW_S, failed
from settlebook.functions.times import hour_start, interval_to_seconds, time_bucket
from settlebook.operators.duplicates import (
    CHARGE_KEY_COLUMNS,
    is_repeat,
    with_adjacent_charges,
)
from settlebook.operators.failures import aggregate_failures
from settlebook.scaling.skew import salted_join
from settlebook.schema import AMOUNT, TIME
from settlebook.sources.commits import KeyedTable
from settlebook.streaming.history import HistoryTable
from settlebook.streaming.job import StreamJob

_TRANSACTION_DDL = (
    f"transaction_id string, user_id string, amount {AMOUNT}, created_at {TIME}"
)


class DuplicateFlags(StreamJob):
    """Flags transactions that follow another with the same user and amount within ``window_s``.

    Ordering uses event time, not arrival time. A late row can flag the next transaction or become
    its new predecessor, but it never clears a flag.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_s: int = DUPLICATE_WINDOW_S
    ):
        super().__init__(spark, folder)
        self.window_s = window_s
        self._charges = HistoryTable(
            spark,
            f"{folder}/charges",
            _TRANSACTION_DDL,
            CHARGE_KEY_COLUMNS,
            "created_at",
        )
        self.flags = KeyedTable(
            spark,
            f"{folder}/flags",
            f"{_TRANSACTION_DDL}, prev_txn string, prev_txn_time {TIME}",
            ["transaction_id"],
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        return transactions.select("transaction_id", *CHARGE_KEY_COLUMNS, "created_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._charges.add(batch, batch_id)
        bucket = time_bucket(col("created_at"), self.window_s)
        affected_buckets = incoming.select(
            *CHARGE_KEY_COLUMNS, explode(sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        # Time buckets are read in full, so any predecessor found within the window is the actual one.
        history = self._charges.near(incoming, 2 * self.window_s, batch_id).withColumn(
            "slot", bucket
        )
        neighbors = salted_join(
            history,
            affected_buckets.distinct(),
            [*CHARGE_KEY_COLUMNS, "slot"],
            "left_semi",
        )
        flags = with_adjacent_charges(
            incoming.unionByName(neighbors.drop("slot")), self.window_s
        )
        predecessor_columns = {
            "prev_txn": col("previous.transaction_id"),
            "prev_txn_time": col("previous.created_at"),
        }
        self.flags.upsert(
            flags.filter(is_repeat()).withColumns(predecessor_columns), batch_id
        )

    def result(self) -> DataFrame:
        gap = interval_to_seconds(
            col("created_at") - col("prev_txn_time"), below_s=self.window_s
        )
        return self.flags.read().withColumn("seconds_apart", gap).drop("prev_txn_time")


class HourlyFailureRates(StreamJob):
    """Maintains each bank's failure rate and failed volume per clock hour.

    State is only one row per hour and bank, so it can be retained indefinitely to handle late data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            f"hour_start {TIME}, bank string, total bigint, failed bigint,"
            f" failure_rate_pct decimal(5,2), failed_volume_inr {MONEY_TYPE}",
            ["hour_start", "bank"],
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        hour = hour_start(col("created_at")).alias("hour_start")
        return aggregate_failures(
            transactions, hour, "bank", failed_volume_inr=sum_money("amount", failed())
        )

    def process(self, updated_hours: DataFrame, batch_id: int) -> None:
        if self.hours.has(batch_id):
            # This replayed batch is already committed, but Spark must execute it to rebuild its state.
            updated_hours.write.format("noop").mode("append").save()
        else:
            self.hours.upsert(updated_hours, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
