"""Validation of the declared schema constraints.

Parquet does not enforce key, domain or length constraints. The ``check_`` functions report
violations, and ``rejection_reason`` lets a load or merge reject invalid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)

from settlebook.functions.rules import first_match
from settlebook.scaling.skew import salted_join
from settlebook.schema import AMOUNT, STATUSES, Field, Table


def apply_defaults(rows: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a default value. Explicit nulls are preserved."""
    missing = [
        field
        for field in table.fields
        if field.default and field.name not in rows.columns
    ]
    return rows.select(
        "*", *[lit(field.default).alias(field.name) for field in missing]
    )


def cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. An invalid cast fails the job."""

    def cast_or_raise(field: Field) -> Column:
        error = raise_error(concat(lit("cannot convert "), _format_field(field)))
        return (
            when(_cast_fails(field), error)
            .otherwise(_try_cast_field(field))
            .alias(field.name)
        )

    return apply_defaults(rows, table).select(*map(cast_or_raise, table.fields))


def try_cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Like ``cast_to_schema``, but set uncastable values to null and list them in ``unconverted``.

    That column is null if all casts succeed; otherwise it is like ``amount: ten; created_at: soon``.
    """
    errors = concat_ws(
        "; ", *[when(_cast_fails(f), _format_field(f)) for f in table.fields]
    )
    return apply_defaults(rows, table).select(
        *[_try_cast_field(field).alias(field.name) for field in table.fields],
        nullif(errors, lit("")).alias("unconverted"),
    )


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return ``(tbl, row_count)`` for each named table, to verify a load."""
    count = F.count("*").alias("row_count")
    return union_table_results(
        **{name: rows.agg(count) for name, rows in tables.items()}
    )


def union_table_results(**results: DataFrame) -> DataFrame:
    """Union per-table results that share a schema, prepending the table name as ``tbl``."""
    combined, *others = [
        df.select(lit(name).alias("tbl"), "*") for name, df in results.items()
    ]
    for other in others:
        combined = combined.unionByName(other)
    return combined


def check_primary_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicate key, plus one row for null keys if there are any."""
    key = col("key_value")
    return (
        rows.groupBy(col(table.key).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .filter(key.isNull() | (col("row_count") > 1))
        .select(
            key,
            when(key.isNull(), "null_key").otherwise("repeated_key").alias("violation"),
            "row_count",
        )
    )


def check_not_null(rows: DataFrame, table: Table) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``.

    The primary key is checked separately by ``check_primary_key``.
    """
    required = [
        field.name
        for field in table.fields
        if field.required and field.name != table.key
    ]
    checks = [
        (col(name).isNull(), struct(lit(name).alias("column_name")))
        for name in required
    ]
    return _explode_violations(rows, checks)


def check_domain(rows: DataFrame, table: Table) -> DataFrame:
    """Return the ID and status of rows with an invalid status. Null is allowed."""
    return rows.filter(_has_invalid_status(table)).select(
        col(table.key).alias("record_id"), col(table.status).alias("status")
    )


def check_foreign_key(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows with no matching parent key. Null keys are allowed."""
    keyed_children = children.filter(col(key).isNotNull())
    orphans = salted_join(
        keyed_children, parents.select(key).distinct(), [key], "left_anti"
    )
    return orphans.select(children.columns)


def check_type_bounds(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per oversized string, with its length, and per amount overflowing its type."""
    checks = []
    for field in _get_bounded_fields(table):
        length = F.length(field.name) if field.length else lit(None).cast("int")
        detail = struct(
            lit(field.name).alias("column_name"), length.alias("text_length")
        )
        checks.append((_is_out_of_bounds(field), detail))
    return _explode_violations(rows, checks).select(
        col(table.key).alias("record_id"), "column_name", "text_length"
    )


def rejection_reason(table: Table) -> Column:
    """Return the first row-level constraint violation, or null for a valid row."""
    required = [field.name for field in table.fields if field.required]
    bounded_fields = _get_bounded_fields(table)
    checks = [
        *[(col(name).isNull(), f"missing_{name}") for name in required],
        *[
            (_is_out_of_bounds(field), f"oversized_{field.name}")
            for field in bounded_fields
        ],
        (_has_invalid_status(table), "unknown_status"),
    ]
    return first_match(checks)


def flag_orphan_payments(payments: DataFrame, transaction_ids: DataFrame) -> DataFrame:
    """Set ``reason``, if not already set, on payments that reference an unknown transaction.

    ``transaction_ids`` must be distinct.
    """
    known_ids = transaction_ids.select("transaction_id", lit(True).alias("_known"))
    is_orphan = col("transaction_id").isNotNull() & col("_known").isNull()
    return (
        salted_join(payments, known_ids, ["transaction_id"], "left")
        .withColumn(
            "reason", coalesce("reason", when(is_orphan, "unknown_transaction"))
        )
        .select(payments.columns)
    )


def _has_invalid_status(table: Table) -> Column:
    return ~col(table.status).isin(*STATUSES)


def _get_bounded_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.length or field.type == AMOUNT]


def _is_out_of_bounds(field: Field) -> Column:
    return F.length(field.name) > field.length if field.length else _cast_fails(field)


def _try_cast_field(field: Field) -> Column:
    return col(field.name).try_cast(field.type)


def _cast_fails(field: Field) -> Column:
    return col(field.name).isNotNull() & _try_cast_field(field).isNull()


def _format_field(field: Field) -> Column:
    return concat(lit(f"{field.name}: "), col(field.name).cast("string"))


def _explode_violations(
    rows: DataFrame, checks: list[tuple[Column, Column]]
) -> DataFrame:
    """Return each row once per violation, appending the fields of that check's detail struct."""
    has_violation = first_match([(condition, True) for condition, _ in checks], False)
    details = array_compact(
        array(*[when(condition, detail) for condition, detail in checks])
    )
    return rows.filter(has_violation).select("*", inline(details))
