"""Streaming ingestion of transactions from the raw feed or from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, to_date, when

from settlebook.cluster.concurrency import run_concurrently
from settlebook.cluster.scratch import ScratchDir
from settlebook.functions.numbers import MONEY_TYPE, sum_money
from settlebook.operators.quality import exclusion_reason
from settlebook.schema import TIME, TRANSACTIONS
from settlebook.sources.commits import AppendTable
from settlebook.sources.csv_lines import parse_lines
from settlebook.streaming.history import HistoryTable
from settlebook.streaming.job import StreamJob


class CleanIngest(StreamJob):
    """Validates and deduplicates the raw feed into ``clean``; rejected rows go to ``quarantine``.

    A duplicate matches an accepted row on every column except ``received_at``. Both have the same
    creation time, so only that time range of the clean table is scanned, even for late data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = HistoryTable(
            spark,
            f"{folder}/clean",
            TRANSACTIONS.feed_ddl,
            [TRANSACTIONS.key],
            TRANSACTIONS.time,
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{TRANSACTIONS.feed_ddl}, reason string, copies bigint",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("reason", exclusion_reason())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(col("reason").isNull()).drop("reason")
        invalid = batch.filter(col("reason").isNotNull()).withColumn("copies", lit(1))
        with ScratchDir(self.spark) as scratch:
            versions = scratch.spill(self._distinct_versions(valid, batch_id))
            duplicates = versions.filter(col("copies") > 0).withColumn(
                "reason", lit("repeat")
            )
            rejected = invalid.unionByName(duplicates.drop("is_new"))
            run_concurrently(
                self.spark,
                lambda: self.clean.add(versions.filter("is_new"), batch_id),
                lambda: self.quarantine.append(rejected, batch_id),
            )

    def _distinct_versions(self, valid: DataFrame, batch_id: int) -> DataFrame:
        """Return each distinct record with an ``is_new`` flag and its duplicate count, ``copies``."""
        existing = self.clean.near(valid, 0, batch_id)
        is_incoming = col("arrived")
        is_new = bool_and(is_incoming)
        return (
            valid.withColumn("arrived", lit(True))
            .unionByName(existing.withColumn("arrived", lit(False)))
            .groupBy(TRANSACTIONS.columns)
            .agg(
                F.min(when(is_incoming, col("received_at"))).alias("received_at"),
                is_new.alias("is_new"),
                (count_if(is_incoming) - is_new.cast("int")).alias("copies"),
            )
        )

    def result(self) -> DataFrame:
        """Return row counts and amounts by creation date and outcome, covering the entire feed."""
        accepted = self.clean.read().withColumns(
            {"reason": lit("accepted"), "copies": lit(1)}
        )
        total = F.sum(col("amount") * col("copies")).cast("decimal(28,4)")
        return (
            accepted.unionByName(self.quarantine.read())
            .groupBy(
                to_date("created_at").alias("txn_date"), col("reason").alias("outcome")
            )
            .agg(F.sum("copies").alias("row_count"), total.alias("total_amount"))
        )


class CsvIngest(StreamJob):
    """Loads each CSV export once into typed ``transactions``; malformed lines go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.transactions = AppendTable(
            spark, f"{folder}/transactions", f"{TRANSACTIONS.ddl}, file_name string"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line_text string, error string",
        )
        self._loads = AppendTable(
            spark,
            f"{folder}/loads",
            f"file_name string, loaded_lines bigint, malformed_lines bigint, total_amount {MONEY_TYPE},"
            f" first_created_at {TIME}, last_created_at {TIME}",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.select("file_name", "line_text")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        is_valid = col("readable")
        parsed = (
            parse_lines(lines, TRANSACTIONS)
            .withColumn("readable", col("error").isNull())
            .withColumn("line_text", when(~is_valid, col("line_text")))
        )
        with ScratchDir(self.spark) as scratch:
            parsed = scratch.spill(parsed)
            # Union in the file names so that files with no data lines still get a load record.
            audit_rows = parsed.unionByName(
                lines.select("file_name"), allowMissingColumns=True
            )
            load_stats = audit_rows.groupBy("file_name").agg(
                count_if(is_valid).alias("loaded_lines"),
                count_if(~is_valid).alias("malformed_lines"),
                sum_money("amount").alias("total_amount"),
                F.min("created_at").alias("first_created_at"),
                F.max("created_at").alias("last_created_at"),
            )
            run_concurrently(
                self.spark,
                lambda: self.transactions.append(parsed.filter(is_valid), batch_id),
                lambda: self.quarantine.append(parsed.filter(~is_valid), batch_id),
            )
            self._loads.append(load_stats, batch_id)

    def result(self) -> DataFrame:
        """Return load statistics per export file, aggregated across batches."""
        return (
            self._loads.read()
            .groupBy("file_name")
            .agg(
                F.sum("loaded_lines").alias("loaded_lines"),
                F.sum("malformed_lines").alias("malformed_lines"),
                sum_money("total_amount").alias("total_amount"),
                F.min("first_created_at").alias("first_created_at"),
                F.max("last_created_at").alias("last_created_at"),
            )
        )
