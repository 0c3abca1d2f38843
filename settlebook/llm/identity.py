"""Unique row ids and hash-based fold assignment for a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    crc32,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from settlebook.cluster.scratch import spill
from settlebook.scaling.ordering import spread_sort


def assign_row_ids(docs: DataFrame, descending: bool = False) -> DataFrame:
    """Return ``(row, doc_id, text, original)``, with a unique row id and the input row as a struct.

    Row ids follow ``doc_id`` order, with nulls last and ties broken by a hash of the whole row. If
    ``doc_id`` is unique and non-null, as expected, the row id is derived from it and only that
    column is read. Otherwise the rows are sorted and materialised so ids are stable across retries.
    """
    doc_id = col("doc_id")
    rows = docs.select(doc_id.cast("long"), "text", struct("*").alias("original"))
    invalid_ids = (
        rows.groupBy("doc_id").count().filter(doc_id.isNull() | (col("count") > 1))
    )
    if invalid_ids.count() == 0:
        return rows.withColumn("row", bitwise_not(doc_id) if descending else doc_id)
    sort_key = doc_id.desc_nulls_last() if descending else doc_id.asc_nulls_last()
    sorted_rows = spread_sort(rows, sort_key, xxhash64(col("original").cast("string")))
    return spill(sorted_rows.withColumn("row", monotonically_increasing_id()))


def select_original_rows(indexed_docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Semi-join ``assign_row_ids`` output to ``selected_ids`` on ``row`` and restore its columns."""
    return indexed_docs.join(selected_ids.select("row"), "row", "left_semi").select(
        "original.*"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
