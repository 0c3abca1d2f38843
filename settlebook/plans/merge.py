"""Validate raw feeds and upsert them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, xxhash64, zeroifnull

from settlebook.cluster import files
from settlebook.cluster.scratch import ScratchDir
from settlebook.operators.constraints import (
    cast_to_schema,
    flag_orphan_payments,
    rejection_reason,
)
from settlebook.operators.quality import get_latest_records
from settlebook.schema import Table
from settlebook.sources.commits import AppendTable, KeyedTable

INITIAL_LOAD = 0


class MergedTable:
    """A stored table that merges each numbered delivery (batch) of its feed exactly once.

    A fingerprint of the feed is recorded under the delivery number before merging, which makes
    merges idempotent: a new feed gets the next number, rerunning an interrupted merge completes it,
    and rerunning a completed merge is a no-op. A merge does not read the existing rows.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.table = table
        self._receipts = f"{folder}/deliveries/{table.name}"
        self.rows = KeyedTable(spark, f"{folder}/{table.name}", table.ddl, [table.key])
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine/{table.name}",
            f"{table.feed_ddl}, reason string",
        )

    def seed(self, initial_rows: DataFrame) -> None:
        """Initialize the table with a copy of ``initial_rows``, unless it is already seeded."""
        self.rows.upsert(initial_rows, INITIAL_LOAD)

    def merge(
        self,
        feed: DataFrame,
        delivery: int | None = None,
        transactions: DataFrame | None = None,
    ) -> int:
        """Upsert the latest valid record for each key, and quarantine invalid rows with a reason.

        Returns the delivery number. Pass an unused ``delivery`` to reapply a known feed; a number
        already used for different rows raises ``ValueError``. For payments, ``transactions``
        supplies the IDs for the foreign key check.
        """
        delivery = self._receive(feed, delivery)
        if self.rows.has(delivery):
            return delivery
        table, reason = self.table, col("reason")
        validated = feed.withColumn("reason", rejection_reason(table))
        with ScratchDir(feed.sparkSession) as scratch:
            if transactions is not None:
                known_ids = transactions.select("transaction_id").distinct()
                validated = scratch.spill(flag_orphan_payments(validated, known_ids))
            self.quarantine.append(validated.filter(reason.isNotNull()), delivery)
            self.rows.upsert(
                self._winners(validated.filter(reason.isNull()).drop("reason")),
                delivery,
            )
        return delivery

    def actions(self, delivery: int) -> DataFrame:
        """Return the table as of ``delivery`` with each row's action: inserted, updated or kept."""
        old = self.rows.read(delivery - 1).alias("old")
        new = self.rows.written_by(delivery).alias("new")
        old_key = col(f"old.{self.table.key}")
        new_key = col(f"new.{self.table.key}")
        is_unchanged = new_key.isNull()
        merged_cols = [
            when(is_unchanged, col(f"old.{name}"))
            .otherwise(col(f"new.{name}"))
            .alias(name)
            for name in self.table.columns
        ]
        action = (
            when(is_unchanged, "kept")
            .when(old_key.isNull(), "inserted")
            .otherwise("updated")
        )
        return old.join(new, old_key == new_key, "full").select(
            *merged_cols, action.alias("action")
        )

    def _receive(self, feed: DataFrame, delivery: int | None) -> int:
        fingerprint = _fingerprint(feed)
        markers = (
            name.split("_", 1) for name in files.names_in(self.spark, self._receipts)
        )
        known_fingerprints = {int(number): digest for number, digest in markers}
        if delivery is None:
            matching = [
                number
                for number, digest in known_fingerprints.items()
                if digest == fingerprint
            ]
            latest = max(known_fingerprints, default=INITIAL_LOAD)
            # An interrupted merge superseded by a later delivery restarts under a new number.
            resumable = [
                number
                for number in matching
                if number == latest or self.rows.has(number)
            ]
            delivery = max(resumable, default=latest + 1)
        if (
            delivery <= INITIAL_LOAD
            or known_fingerprints.get(delivery, fingerprint) != fingerprint
        ):
            raise ValueError(f"delivery {delivery} was used for other rows")
        files.touch(self.spark, f"{self._receipts}/{delivery}_{fingerprint}")
        return delivery

    def _winners(self, valid_rows: DataFrame) -> DataFrame:
        table = self.table
        order_cols = ["received_at", table.status, table.amount, table.time]
        rounded = valid_rows.withColumn(table.amount, F.round(table.amount, 2))
        return cast_to_schema(get_latest_records(rounded, table.key, order_cols), table)


def _fingerprint(df: DataFrame) -> str:
    """Return a fingerprint (row count and hash sum) independent of row order and file layout."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38,0)")
    row_count, hash_sum = df.agg(count("*"), zeroifnull(F.sum(row_hash))).first()
    return f"{row_count}_{int(hash_sum) % 2**64:016x}"
