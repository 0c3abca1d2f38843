"""Load CSV exports into warehouse tables, and export cleaned transactions from the raw feed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    spark_partition_id,
    struct,
    when,
)

from settlebook.cluster.concurrency import run_concurrently
from settlebook.cluster.scratch import ScratchDir
from settlebook.functions.numbers import sum_money, zero_if_null
from settlebook.functions.times import month_start
from settlebook.operators.constraints import (
    cast_to_schema,
    flag_orphan_payments,
    rejection_reason,
    union_table_results,
)
from settlebook.operators.quality import is_clean, get_latest_records
from settlebook.scaling.skew import detect_skew, get_max_rows_per_key, salted_join
from settlebook.schema import PAYMENTS, TRANSACTIONS, Table
from settlebook.sources.csv_files import read_csv, write_csv
from settlebook.sources.csv_inference import with_inferred_types
from settlebook.sources.csv_lines import parse_lines, well_formed_fields
from settlebook.sources.reports import replace_table
from settlebook.sources.warehouse import Warehouse, choose_bucket_count


def load_tables(
    transaction_lines: DataFrame, payment_lines: DataFrame, folder: str
) -> DataFrame:
    """Overwrite both warehouse tables at ``folder`` with the lines that satisfy all constraints.

    Rejected data lines go to ``quarantine/<table>`` with their file name, line number and reason.
    Returns the loaded row count, rejected line count and total loaded amount per table.
    """
    spark = transaction_lines.sparkSession
    reason = col("reason")
    warehouse = Warehouse(spark, folder)

    def write_table(table: Table, validated: DataFrame) -> DataFrame:
        validated = _reject_duplicates(
            validated, scratch.spill(_find_first_occurrences(validated, table)), table
        )
        rejected = validated.filter(reason.isNotNull()).select(
            *transaction_lines.columns, reason
        )
        stored, quarantined = run_concurrently(
            spark,
            lambda: warehouse.replace(
                table, validated.filter(reason.isNull()), buckets
            ),
            lambda: replace_table(rejected, f"{folder}/quarantine", table.name),
        )
        return stored.agg(
            count("*").alias("row_count"),
            quarantined.agg(count("*")).scalar().alias("rejected_count"),
            sum_money(table.amount).alias("total_amount"),
        )

    with ScratchDir(spark) as scratch:
        transactions, payments = run_concurrently(
            spark,
            lambda: scratch.spill(_validate_lines(transaction_lines, TRANSACTIONS)),
            lambda: scratch.spill(_validate_lines(payment_lines, PAYMENTS)),
        )
        buckets = choose_bucket_count(
            transactions.select(TRANSACTIONS.columns), payments
        )
        transaction_counts = write_table(TRANSACTIONS, transactions)
        payments = scratch.spill(
            flag_orphan_payments(payments, warehouse.read(TRANSACTIONS))
        )
        return union_table_results(
            transactions=transaction_counts, payments=write_table(PAYMENTS, payments)
        )


def _validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the lines and add a rejection ``reason`` for those that fail row-level validation."""
    reason = coalesce("error", rejection_reason(table))
    return parse_lines(lines, table).withColumn("reason", reason).drop("error")


def _find_first_occurrences(validated: DataFrame, table: Table) -> DataFrame:
    """Return the first occurrence, by file name and line number, of each duplicate key in valid rows."""
    return (
        validated.filter(col("reason").isNull())
        .groupBy(table.key)
        .agg(
            F.min(struct("file_name", "line_no")).alias("first"),
            count("*").alias("lines"),
        )
        .filter(col("lines") > 1)
    )


def _reject_duplicates(
    validated: DataFrame, first_occurrences: DataFrame, table: Table
) -> DataFrame:
    duplicate_reason = when(
        struct("file_name", "line_no") != col("first"), "repeated_key"
    )
    joined = salted_join(validated, first_occurrences, [table.key], "left")
    return joined.withColumn("reason", coalesce("reason", duplicate_reason))


def load_unchecked(
    transaction_lines: DataFrame, payment_lines: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load all well-formed lines with inferred types and no constraint checks, for a quick start."""

    def write_table(table: Table, lines: DataFrame) -> DataFrame:
        with ScratchDir(lines.sparkSession) as scratch:
            inferred = with_inferred_types(
                scratch.spill(well_formed_fields(lines, table)), table
            )
            return replace_table(cast_to_schema(inferred, table), folder, table.name)

    return run_concurrently(
        transaction_lines.sparkSession,
        lambda: write_table(TRANSACTIONS, transaction_lines),
        lambda: write_table(PAYMENTS, payment_lines),
    )


def store_tables(
    transactions: DataFrame,
    payments: DataFrame,
    folder: str,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite both warehouse tables and return their control totals by month and status."""
    spark = transactions.sparkSession
    warehouse, buckets = Warehouse(spark, folder), buckets or choose_bucket_count(
        transactions, payments
    )

    def write_table(table: Table, df: DataFrame) -> DataFrame:
        skew = detect_skew(df, ["transaction_id"])
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(df.count() / get_max_rows_per_key(df))
        )
        return _compute_control_totals(
            warehouse.replace(table, df, buckets), table, num_partitions, skew
        )

    transaction_totals, payment_totals = run_concurrently(
        spark,
        lambda: write_table(TRANSACTIONS, transactions),
        lambda: write_table(PAYMENTS, payments),
    )
    return union_table_results(transactions=transaction_totals, payments=payment_totals)


def _compute_control_totals(
    df: DataFrame, table: Table, num_partitions: int, skew: Column | None
) -> DataFrame:
    """Compute the row count, distinct transaction count and total amount by month and status.

    Uses ``num_partitions`` balanced partitions because a task holds every ID that it counts. By
    default, Spark would give a task a whole bucket or a fixed share of the table, however large.
    """
    txn_id = col("transaction_id")
    salt = col("salt")
    needs_salt = txn_id.isNull() if skew is None else txn_id.isNull() | (skew > 0)
    salt_value = F.hash(table.key, spark_partition_id())
    totals_by_id = (
        df.select(
            month_start(col(table.time)).alias("month_start"),
            col(table.status).alias("status"),
            txn_id,
            table.amount,
            when(needs_salt, salt_value).alias("salt"),
        )
        .repartition(num_partitions, txn_id, salt)
        .groupBy("month_start", "status", txn_id, salt)
        .agg(count("*").alias("rows"), F.sum(table.amount).alias("amount"))
    )
    # Only the few salted IDs can still appear more than once per month and status.
    distinct_count = count(when(salt.isNull(), txn_id)) + count_distinct(
        when(salt.isNotNull(), txn_id)
    )
    return totals_by_id.groupBy("month_start", "status").agg(
        zero_if_null(F.sum("rows")).alias("row_count"),
        distinct_count.alias("distinct_transactions"),
        sum_money("amount").alias("total_amount"),
    )


def export_cleaned_transactions(feed: DataFrame, folder: str) -> DataFrame:
    """Export the latest clean, loadable version of each transaction to ``cleaned_transactions``.

    Returns the exported rows, read back from CSV.
    """
    # An empty ID would be read back from CSV as null, which the load rejects.
    has_ids = (col("transaction_id") != "") & (col("user_id") != "")
    loadable = feed.withColumn("amount", F.round("amount", 2)).filter(
        has_ids & is_clean() & rejection_reason(TRANSACTIONS).isNull()
    )
    order_cols = ["received_at", "status", "amount", "created_at", "user_id"]
    latest_records = cast_to_schema(
        get_latest_records(loadable, TRANSACTIONS.key, order_cols), TRANSACTIONS
    )
    path = write_csv(latest_records, folder, "cleaned_transactions")
    return read_csv(feed.sparkSession, path, TRANSACTIONS)
