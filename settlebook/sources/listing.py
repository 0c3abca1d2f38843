"""List a DataFrame's source files, to distinguish new input from already processed input."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

LISTING_DDL = "path string, bytes bigint, modified bigint"


def source_files(df: DataFrame) -> DataFrame:
    """Return one ``LISTING_DDL`` row per input file. A rewritten file produces a different row."""
    return (
        df.sparkSession.read.format("binaryFile")
        .load([_escape_glob_path(uri) for uri in df.inputFiles()])
        .select(
            source_path().alias("path"),
            col("length").alias("bytes"),
            unix_micros("modificationTime").alias("modified"),
        )
    )


def source_path() -> Column:
    """Return the ``path`` of a row's source file. Filtering on it prunes whole files."""
    return col("_metadata.file_path")


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so readers treat it as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
