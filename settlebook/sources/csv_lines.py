"""Parse malformed CSV exports line by line, so every error has a file name and line number.

``lines`` arguments are DataFrames of ``(file_name, line_no, line_text)``. Each line is one record
and headers may appear anywhere, so lines are parsed independently and one large file is handled the
same way as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    col,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from settlebook.cluster.scratch import spill
from settlebook.functions.csv_fields import (
    field_value,
    split_fields,
    parse_amount,
    parse_timestamp,
)
from settlebook.functions.rules import first_match
from settlebook.schema import Table

# By default Spark would also end a line at a stray carriage return inside a field.
LINE_END = "\n"


def source_file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def source_line() -> Column:
    """Return a ``LINE_END``-delimited line, stripping the carriage return of a CRLF ending."""
    line = col("value")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines, using parallel splits for large files."""
    split_keys = ["file_path", "file_block_start"]
    raw_lines = spark.read.text(path, lineSep=LINE_END).select(
        source_file_name().alias("file_name"),
        *[f"_metadata.{name}" for name in split_keys],
        monotonically_increasing_id().alias("serial"),
        source_line().alias("line_text"),
    )
    # The generated ids depend on the input splits, so materialize them to prevent recomputation.
    lines = spill(raw_lines)
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = zeroifnull(F.sum(count("*")).over(preceding_splits))
    offsets = lines.groupBy(split_keys).agg(
        (lines_before + 1 - F.min("serial")).alias("shift")
    )
    return lines.join(spill(offsets), split_keys).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def is_data_line(table: Table) -> Column:
    """Return a predicate matching lines that are neither empty nor a header."""
    line = col("line_text")
    return (line != "") & ~line.startswith(f"{table.key},")


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse data lines into the table's typed columns, which are all null when ``error`` is set.

    The error is the first of 'bad_fields', 'bad_amount' and 'bad_time' that applies. Constraints
    are not checked here.
    """
    typed = {table.amount: col("_amount"), table.time: col("_time")}
    is_valid = col("error").isNull()
    columns = [
        when(is_valid, typed.get(name, col(name))).alias(name) for name in table.columns
    ]
    return _parse_and_validate(lines, table).select(*lines.columns, *columns, "error")


def well_formed_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Return the table's columns as strings for the data lines that parse without error."""
    return (
        _parse_and_validate(lines, table)
        .filter(col("error").isNull())
        .select(table.columns)
    )


def _parse_and_validate(lines: DataFrame, table: Table) -> DataFrame:
    fields = col("_fields")
    string_columns = {
        name: field_value(get(fields, i)) for i, name in enumerate(table.columns)
    }
    parsed_values = struct(
        parse_amount(col(table.amount)).alias("_amount"),
        parse_timestamp(col(table.time)).alias("_time"),
    )
    error = first_match(
        [
            (fields.isNull() | (size(fields) != len(table.fields)), "bad_fields"),
            (col(table.amount).isNotNull() & col("_amount").isNull(), "bad_amount"),
            (col(table.time).isNotNull() & col("_time").isNull(), "bad_time"),
        ]
    )
    return (
        with_fields(lines.filter(is_data_line(table)))
        .withColumn("_fields", _with_defaults(fields, table))
        .withColumns(string_columns)
        .select("*", inline(array(parsed_values)))
        .withColumn("error", error)
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, the line split into fields, or null if its quoting is malformed."""
    # The generator blocks predicate pushdown, so downstream filters do not each re-split the line.
    return lines.withColumn("_fields", explode(array(split_fields(col("line_text")))))


def _with_defaults(fields: Column, table: Table) -> Column:
    """Insert default values when a line is short by exactly the number of columns with defaults."""
    defaults = [
        (i, field.default) for i, field in enumerate(table.fields, 1) if field.default
    ]
    filled = fields
    for position, default in defaults:
        filled = array_insert(filled, position, default)
    return when(size(fields) == len(table.fields) - len(defaults), filled).otherwise(
        fields
    )
