"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``.

The data directory may also hold the raw CSV exports, in ``transactions/`` and ``payments/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from settlebook.cluster.files import exists, is_file
from settlebook.schema import PAYMENTS, TRANSACTIONS, Table
from settlebook.sources.csv_lines import (
    LINE_END,
    read_lines,
    source_file_name,
    source_line,
)

LINES_DDL = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "gateway_txns": TRANSACTIONS.ddl,
    "payments": PAYMENTS.ddl,
    "raw_txns": TRANSACTIONS.feed_ddl,
    "raw_payments": PAYMENTS.feed_ddl,
    "txn_csv_lines": LINES_DDL,
    "payment_csv_lines": LINES_DDL,
}

# Process a backlog in bounded micro-batches, and never skip a file because of its age: by default
# Spark ignores files more than a week older than the newest one.
_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 << 30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # A file stream requires a directory or a glob; this glob matches only the one file.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**_STREAM_OPTIONS).parquet(path)
    )


def stream_lines(
    spark: SparkSession, directory: str, file_name: Column | None = None
) -> DataFrame:
    """Stream ``(file_name, line_text)`` from text files that land anywhere under a directory.

    Pass ``file_name`` when an export is not a single file, e.g. a directory of part files.
    """
    name = source_file_name() if file_name is None else file_name
    reader = spark.readStream.options(**_STREAM_OPTIONS)
    lines = reader.text(directory, lineSep=LINE_END, recursiveFileLookup=True)
    return lines.select(name.alias("file_name"), source_line().alias("line_text"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded transaction log, which has one row per initiated payment."""
    return read_table(spark, data_dir, "gateway_txns")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded settlement records, of which a transaction has zero or more."""
    return read_table(spark, data_dir, "payments")


def read_transactions_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both sides of the reconciliation as ``(transactions, payments)``."""
    return transactions(spark, data_dir), payments(spark, data_dir)


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated transaction feed."""
    return read_table(spark, data_dir, "raw_txns")


def payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated settlement feed."""
    return read_table(spark, data_dir, "raw_payments")


def known_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids from the transaction log and raw feed, including nulls and duplicates."""
    loaded_df = transactions(spark, data_dir)
    feed_df = transaction_feed(spark, data_dir)
    return loaded_df.select(TRANSACTIONS.key).union(feed_df.select(TRANSACTIONS.key))


def transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the transaction CSV exports."""
    return _read_export_lines(spark, data_dir, TRANSACTIONS, "txn_csv_lines")


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the settlement CSV exports."""
    return _read_export_lines(spark, data_dir, PAYMENTS, "payment_csv_lines")


def export_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the lines of both exports as ``(transactions, payments)``."""
    return transaction_lines(spark, data_dir), payment_lines(spark, data_dir)


def _read_export_lines(
    spark: SparkSession, data_dir: str, table: Table, name: str
) -> DataFrame:
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return read_lines(spark, f"{data_dir}/{table.name}")
