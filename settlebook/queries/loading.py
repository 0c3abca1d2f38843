"""Queries that parse CSV exports, write tables and upsert feeds into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster.scratch import new_scratch_path
from settlebook.operators.constraints import (
    try_cast_to_schema,
    row_counts,
    union_table_results,
)
from settlebook.operators.reconcile import build_compact_reconciliation
from settlebook.operators.records import build_unvalidated_records
from settlebook.plans import load
from settlebook.plans.merge import MergedTable
from settlebook.schema import PAYMENTS, TRANSACTIONS
from settlebook.sources import inputs
from settlebook.sources.csv_inference import infer_file_schemas
from settlebook.sources.csv_lines import parse_lines
from settlebook.sources.reports import replace_table


def transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the transaction feed to its 13-column schema and report values that fail to cast."""
    return try_cast_to_schema(inputs.transaction_feed(spark, data_dir), TRANSACTIONS)


def payments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the settlement feed to its 5-column schema and report values that fail to cast."""
    return try_cast_to_schema(inputs.payment_feed(spark, data_dir), PAYMENTS)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each loaded table."""
    transactions, payments = inputs.read_transactions_and_payments(spark, data_dir)
    return row_counts(transactions=transactions, payments=payments)


def parse_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the transaction exports into a typed row or a parse error."""
    return parse_lines(inputs.transaction_lines(spark, data_dir), TRANSACTIONS).drop(
        "line_text"
    )


def parse_payment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the settlement exports into a typed row or a parse error."""
    return parse_lines(inputs.payment_lines(spark, data_dir), PAYMENTS).drop(
        "line_text"
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's schema to detect schema drift and corruption before loading."""
    transactions, payments = map(
        infer_file_schemas, inputs.export_lines(spark, data_dir)
    )
    return union_table_results(transactions=transactions, payments=payments)


def load_tables_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both exports with all constraints enforced and count loaded and rejected rows."""
    output_path = output_dir or new_scratch_path(spark, "load")
    return load.load_tables(*inputs.export_lines(spark, data_dir), output_path)


def inferred_load_and_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both exports without constraint checks and return their compact reconciliation."""
    output_path = output_dir or new_scratch_path(spark, "quick-start")
    tables = load.load_unchecked(*inputs.export_lines(spark, data_dir), output_path)
    return build_compact_reconciliation(build_unvalidated_records(*tables))


def table_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a plain copy of the settlement table, overwriting any existing one, and read it back."""
    output_path = output_dir or new_scratch_path(spark, "copy")
    return replace_table(inputs.payments(spark, data_dir), output_path, PAYMENTS.name)


def write_table_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both tables partitioned, bucketed and sorted, and return their control totals."""
    output_path = output_dir or new_scratch_path(spark, "warehouse")
    return load.store_tables(
        *inputs.read_transactions_and_payments(spark, data_dir), output_path
    )


def export_cleaned_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned, deduplicated feed as CSV, and read its key columns back."""
    output_path = output_dir or new_scratch_path(spark, "export")
    exported = load.export_cleaned_transactions(
        inputs.transaction_feed(spark, data_dir), output_path
    )
    return exported.select(
        "transaction_id", "user_id", "amount", "status", "created_at"
    )


def merge_transaction_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Upsert the transaction feed into a stored copy of the log and return each row's action."""
    target_table = MergedTable(
        spark, output_dir or new_scratch_path(spark, "merge"), TRANSACTIONS
    )
    target_table.seed(inputs.transactions(spark, data_dir))
    delivery = target_table.merge(inputs.transaction_feed(spark, data_dir), delivery)
    output_columns = ["transaction_id", "status", "amount", "created_at", "action"]
    return target_table.actions(delivery).select(output_columns)


def merge_payment_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Upsert the settlement feed into a stored copy of the payments, excluding orphan records."""
    target_table = MergedTable(
        spark, output_dir or new_scratch_path(spark, "merge"), PAYMENTS
    )
    target_table.seed(inputs.payments(spark, data_dir))
    known_ids = inputs.known_transaction_ids(spark, data_dir)
    delivery = target_table.merge(
        inputs.payment_feed(spark, data_dir), delivery, known_ids
    )
    return target_table.actions(delivery)
