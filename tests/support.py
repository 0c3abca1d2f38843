"""Helpers for building small test tables and comparing results."""

import importlib
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from settlebook.scaling.skew import ROWS_PER_KEY_SETTING
from settlebook.sources.inputs import SCHEMAS

START = datetime(2024, 1, 7, 12)

# Treat keys with three or more rows as skewed, and disable automatic broadcast joins.
# Partition coalescing is also off so that small inputs are not merged into a single task.
SKEW_CONF = {
    ROWS_PER_KEY_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}
# Maps DuckDB type names to Spark type names where they differ.
_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(when):
    """Convert seconds after ``START`` to a datetime. Datetimes and None are returned unchanged."""
    if when is None or isinstance(when, datetime):
        return when
    return START + timedelta(seconds=when)


def rupees(amount):
    return None if amount is None else Decimal(str(amount))


def txn(transaction_id, when=0, amount=100, status="SUCCESS", user_id="u", **overrides):
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "amount": rupees(amount),
        "status": status,
        "created_at": at(when),
        **overrides,
    }


def make_payment(
    payment_id, transaction_id, when=10, amount=100, status="SUCCESS", **overrides
):
    return {
        "payment_id": payment_id,
        "transaction_id": transaction_id,
        "processed_amount": rupees(amount),
        "payment_status": status,
        "processed_at": at(when),
        **overrides,
    }


def make_arrow_table(table_name, rows):
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_transactions_df(spark, rows):
    return make_df(spark, "gateway_txns", rows)


def settlements(spark, rows):
    return make_df(spark, "payments", rows)


def make_export_line_rows(**files):
    """Build one export line row for each line of each file."""
    return [
        {"file_name": f"{name}.csv", "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def append_to_tables(data_dir, **tables):
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@contextmanager
def _sql_result(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection.sql(statement)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with _sql_result(data_dir, statement) as result:
        return result.columns, result.fetchall()


def to_multiset(rows):
    """Return a Counter of rows for unordered comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def column(df, name):
    return [row[name] for row in df.collect()]


def collect_as_dict(df, key_col, value_col):
    return {row[key_col]: row[value_col] for row in df.collect()}


def read_job_sql(job):
    """Return a job's reference SQL from its companion ``_sql`` module."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper()
    )


def assert_matches_sql(result_df, data_dir, statement):
    """Assert that the DataFrame matches the statement's column names, column types and rows."""
    with _sql_result(data_dir, statement) as expected:
        expected_types = [
            _SQL_TYPES.get(dtype, dtype.lower()) for dtype in map(str, expected.types)
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise Stopped
