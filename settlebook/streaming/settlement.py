"""Reconciliation of the transaction and settlement streams. Either side may arrive first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from settlebook.cluster.scratch import ScratchDir
from settlebook.functions import rules
from settlebook.functions.times import interval_literal
from settlebook.operators.records import (
    JOIN_KEY,
    inner_join_payments,
    get_unpaid_transactions,
    unpaid_record_keys,
)
from settlebook.scaling.lookup import bloom_prefilter
from settlebook.schema import AMOUNT, PAYMENTS, TIME
from settlebook.sources.commits import COMMIT, AppendTable, KeyedTable
from settlebook.streaming.history import HistoryTable
from settlebook.streaming.job import StreamJob

_TRANSACTION_COLUMNS = [JOIN_KEY, "amount", "status", "upi_app", "bank", "created_at"]
_ARRIVAL_DDL = (
    f"{PAYMENTS.ddl}, amount {AMOUNT}, status string, upi_app string, bank string,"
    f" created_at {TIME}, is_payment boolean, event_at {TIME}"
)
# Minimum number of previous batches scanned for transactions that match buffered payments.
_LOOK_BACK = 8


class _UnionStreamJob(StreamJob):
    """A job that unions both streams, so each micro-batch contains the new rows from both."""

    def prepare(self, transactions: DataFrame, payments: DataFrame) -> DataFrame:
        charges = transactions.select(
            *_TRANSACTION_COLUMNS, lit(False).alias("is_payment")
        )
        valid_payments = payments.dropna(subset=[JOIN_KEY, "processed_at"]).withColumn(
            "is_payment", lit(True)
        )
        arrivals = charges.unionByName(valid_payments, allowMissingColumns=True)
        return arrivals.withColumn("event_at", coalesce("created_at", "processed_at"))


def _split_arrivals(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the unioned rows back into transactions and payments."""
    return (
        arrivals.filter(~col("is_payment")).select(_TRANSACTION_COLUMNS),
        arrivals.filter("is_payment").select(PAYMENTS.columns),
    )


class LiveReconciliation(_UnionStreamJob):
    """Reconciles each transaction with payments up to ``tolerance_s`` before or after it.

    An unmatched transaction is stored as unpaid immediately. A later match deletes that record.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_s: int = 3_600):
        super().__init__(spark, folder)
        self.tolerance_s = tolerance_s
        self._arrivals = HistoryTable(
            spark, f"{folder}/arrivals", _ARRIVAL_DDL, [JOIN_KEY], "event_at"
        )
        self.records = KeyedTable(
            spark,
            f"{folder}/records",
            f"transaction_id string, payment_id string, created_at {TIME},"
            " variance decimal(13,2), reconciliation_status string",
            [JOIN_KEY, "payment_id"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._arrivals.add(batch, batch_id)
        new_charges, new_payments = _split_arrivals(incoming)
        old_charges, old_payments = _split_arrivals(
            self._arrivals.near(incoming, self.tolerance_s, batch_id)
        )
        new_matches = inner_join_payments(new_charges, new_payments.union(old_payments))
        late_matches = inner_join_payments(old_charges, new_payments)
        candidates = new_matches.withColumn("is_late", lit(False)).unionByName(
            late_matches.withColumn("is_late", lit(True))
        )
        within_tolerance = F.abs(rules.settlement_interval()) <= interval_literal(
            self.tolerance_s
        )
        with ScratchDir(self.spark) as scratch:
            matches = scratch.spill(
                candidates.filter(within_tolerance).drop("upi_app", "bank")
            )
            records = (
                matches.unionByName(
                    get_unpaid_transactions(new_charges, matches),
                    allowMissingColumns=True,
                )
                .withColumn("has_payment", col("is_late").isNotNull())
                .select(
                    "*",
                    rules.variance().alias("variance"),
                    rules.reconciliation_status(),
                )
            )
            self.records.upsert(
                records, batch_id, unpaid_record_keys(matches.filter("is_late"))
            )

    def result(self) -> DataFrame:
        return self.records.read()


class SettlementTimeouts(_UnionStreamJob):
    """Alerts on each successful transaction with no payment processed by its deadline.

    Deadlines use event time: a payment processed on time clears the alert even if it arrives
    late, and one processed after the deadline never does.

    A payment may arrive arbitrarily long before its transaction, so it is buffered until that ID is
    seen. Late payments may be buffered too, which is harmless. They are evicted by a lookback window
    that is twice as long every second batch, four times every fourth, and so on. A payment k batches
    late is thus evicted after about k more, and each batch reads IDs from O(log n) batches on average.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit_s: int = rules.HIGH_DELAY_S
    ):
        super().__init__(spark, folder)
        self.limit_s = limit_s
        self._seen = AppendTable(
            spark, f"{folder}/transaction_ids", "transaction_id string"
        )
        self.waiting = KeyedTable(
            spark,
            f"{folder}/waiting_payments",
            f"transaction_id string, processed_at {TIME}",
            [JOIN_KEY, "processed_at"],
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            f"transaction_id string, amount {AMOUNT}, upi_app string, bank string,"
            f" created_at {TIME}, deadline {TIME}",
            [JOIN_KEY],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            charges, payments = _split_arrivals(scratch.spill(batch))
            self._seen.append(charges, batch_id)
            buffered = self.waiting.read(batch_id - 1).withColumn("is_new", lit(False))
            candidates = scratch.spill(
                buffered.unionByName(
                    _get_earliest_payment_times(payments).withColumn(
                        "is_new", lit(True)
                    )
                )
            )
            seen_ids = bloom_prefilter(
                self._recent_ids(batch_id), candidates, [JOIN_KEY]
            )
            unmatched = candidates.filter("is_new").join(
                seen_ids, JOIN_KEY, "left_anti"
            )
            evicted = candidates.filter("NOT is_new").join(
                seen_ids, JOIN_KEY, "left_semi"
            )
            self.waiting.upsert(unmatched, batch_id, evicted)

            successful = charges.filter(rules.succeeded()).withColumn(
                "deadline", col("created_at") + interval_literal(self.limit_s)
            )
            new_alerts = successful.join(
                _get_earliest_payment_times(candidates), JOIN_KEY, "left"
            ).filter(~_is_within_deadline())
            cleared_alerts = (
                self._cleared_by(candidates.filter("is_new"), batch_id)
                if batch_id
                else None
            )
            self.alerts.upsert(new_alerts, batch_id, cleared_alerts)

    def _recent_ids(self, batch_id: int) -> DataFrame:
        largest_power_of_two = batch_id & -batch_id
        min_batch_id = batch_id - _LOOK_BACK * largest_power_of_two
        segments = [
            segment
            for segment in self._seen.pieces(batch_id + 1)
            if segment[-1] >= min_batch_id
        ]
        return (
            self._seen.read_pieces(segments)
            .filter(col(COMMIT) >= min_batch_id)
            .select(JOIN_KEY)
        )

    def _cleared_by(self, payments: DataFrame, batch_id: int) -> DataFrame:
        """Return alerts from previous batches whose deadlines these payments met."""
        # Collect the earliest payment time as a literal so that the scan can skip all older alerts.
        min_processed_at = payments.agg(F.min("processed_at").cast("string")).first()[0]
        is_recent = col("deadline") >= lit(min_processed_at).cast(TIME)
        recent_alerts = self.alerts.versions(batch_id - 1).filter(is_recent)
        return (
            bloom_prefilter(recent_alerts, payments, [JOIN_KEY])
            .join(payments, JOIN_KEY)
            .filter(_is_within_deadline())
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _is_within_deadline() -> Column:
    return (col("processed_at") <= col("deadline")).eqNullSafe(True)


def _get_earliest_payment_times(payments: DataFrame) -> DataFrame:
    return payments.groupBy(JOIN_KEY).agg(F.min("processed_at").alias("processed_at"))
