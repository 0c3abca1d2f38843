"""Read and write well-formed CSV with Spark's CSV source. Use ``csv_lines`` for malformed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from settlebook.cluster.files import replacing
from settlebook.functions.csv_fields import mark_line_breaks, restore_line_breaks
from settlebook.schema import TEXT, Table

# RFC 4180 with a header row; string values are preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The parser misreads some quote sequences in pruned columns.
    "columnPruning": False,
}


def write_csv(df: DataFrame, directory: str, name: str) -> str:
    """Overwrite the export ``name`` in ``directory`` and return its path.

    Each file has a header and one line per record, so the files are splittable.
    """
    writer = _transform_string_columns(df, mark_line_breaks).write.options(
        **_CSV_OPTIONS
    )
    with replacing(df.sparkSession, directory, name) as path:
        writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return f"{directory}/{name}"


def read_csv(
    spark: SparkSession, path: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Read CSV files into the table's schema by position, failing on any malformed record.

    ``multiline`` supports external files with quoted line breaks, but uses one task per file.
    """
    reader = spark.read.schema(table.ddl).options(**_CSV_OPTIONS)
    return _transform_string_columns(
        reader.csv(path, mode="FAILFAST", multiLine=multiline), restore_line_breaks
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns, taking column names from their shared header."""
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, mode="FAILFAST", enforceSchema=False
    )
    return _transform_string_columns(raw_df, restore_line_breaks)


def _transform_string_columns(
    df: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    columns = enumerate(df.dtypes)
    return df.withColumns(
        {name: func(df[i]) for i, (name, dtype) in columns if dtype == TEXT}
    )
