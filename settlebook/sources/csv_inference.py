"""Column types of CSV exports, inferred from all their values rather than from a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
    zeroifnull,
)

from settlebook.cluster.scratch import spill
from settlebook.functions.csv_fields import (
    field_value,
    is_integer,
    is_number,
    parse_timestamp,
)
from settlebook.functions.rules import first_match
from settlebook.scaling.skew import salted_join
from settlebook.schema import TEXT, TIME, Table
from settlebook.sources.csv_lines import with_fields

# One bit per type, narrowest first. A column has the first type that all its values fit.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}
_LOSSY_NUMBER_PATTERN = r"\A(-0\z|-?0[0-9]|-?[0-9]{21})"


def inferred_type(text: Column) -> Column:
    """Aggregate: the type of a column's non-null values; 'string' if there are none."""
    fits = first_match(
        [
            (text.isNull(), None),
            (is_integer(text), _TYPE_BITS["bigint"] | _TYPE_BITS["double"]),
            (is_number(text), _TYPE_BITS["double"]),
            (parse_timestamp(text).isNotNull(), _TYPE_BITS["timestamp"]),
        ],
        0,
    )
    all_fit = bit_and(fits)
    types = [(all_fit.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()]
    return first_match(types, TEXT)


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """The columns that each file's first line names, with their types and numbers of values.

    A file whose layout has drifted shows other columns, and a damaged column shows as 'string'.
    Only soundly quoted lines with as many fields as there are names count as evidence.
    """
    line = col("line_text")
    names = split("header", ",")
    value = field_value(col("value"))
    # Stored, the headers have a known size, and lines need no shuffle as long as that is small.
    headers = spill(
        lines.filter(col("line_no") == 1).select("file_name", line.alias("header"))
    )
    evidence = (
        with_fields(salted_join(lines, headers, ["file_name"]))
        .filter(
            (line != "") & (line != col("header")) & (size("_fields") == size(names))
        )
        .select("file_name", posexplode("_fields").alias("position", "value"))
        .groupBy("file_name", "position")
        .agg(inferred_type(value).alias("type"), count(value).alias("values"))
    )
    return (
        headers.select("file_name", posexplode(names).alias("position", "column_name"))
        .join(evidence, ["file_name", "position"], "left")
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            "column_name",
            coalesce("type", lit(TEXT)).alias("inferred_type"),
            zeroifnull("values").alias("value_count"),
        )
    )


def with_inferred_types(texts: DataFrame, table: Table | None = None) -> DataFrame:
    """Turn every column from text into the type that all its values suggest.

    Inference must lose nothing. Fractions become exact decimals rather than doubles, and a column
    stays text if a number is too large or padded, or the ids '007' and '7' would become one. Given
    the ``table`` that the rows are for, its text columns take only a type that spells them back.
    """

    def safe_type(name: str, text: Column) -> Column:
        inferred = inferred_type(text)
        is_lossy = bool_or(is_number(text) & text.rlike(_LOSSY_NUMBER_PATTERN))
        if table is not None and name in table.text_columns:
            is_lossy |= inferred != "bigint"
        return when(is_lossy, TEXT).otherwise(inferred)

    columns = {name: texts[position] for position, name in enumerate(texts.columns)}
    types = texts.agg(
        *[safe_type(name, text) for name, text in columns.items()]
    ).first()
    return texts.withColumns(
        {
            name: _cast_to_inferred_type(text, kind)
            for (name, text), kind in zip(columns.items(), types)
        }
    )


def _cast_to_inferred_type(text: Column, inferred: str) -> Column:
    if inferred == "double":
        # Surplus places are cut rather than rounded, so that a later rounding is the only one.
        return regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1").try_cast(
            "decimal(38,18)"
        )
    return text.try_cast(TIME if inferred == "timestamp" else inferred)
