"""Strict CSV parsing with Spark's built-in string functions.

Spark's CSV reader repairs malformed quoting and accepts loosely formatted numbers such as
``1,250.00``. A ledger load must reject those, so these expressions validate text before casting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

from settlebook.schema import AMOUNT, TIME

# An RFC 4180 field. Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# A field and its trailing comma in a well-formed line. Captures it without the enclosing quotes.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,"]*+)"?+,'

# Exports have one record per line, so line breaks within a value are escaped as these Unicode
# noncharacters, which are reserved for internal use and have no meaning in text.
_LINE_BREAK_PLACEHOLDERS = {"\n": "\ufdd0", "\r": "\ufdd1"}

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}){2} [0-9]{2}(?::[0-9]{2}){2}(?:\.[0-9]{1,6})?\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields for ``field_value``; null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def field_value(field: Column) -> Column:
    """Unescape a field's doubled quotes and line breaks; null if the field is empty."""
    return when(field != "", restore_line_breaks(replace(field, lit('""'), lit('"'))))


def mark_line_breaks(text: Column) -> Column:
    """Replace line breaks with placeholders, preserving the text's length."""
    for line_break, placeholder in _LINE_BREAK_PLACEHOLDERS.items():
        text = replace(text, lit(line_break), lit(placeholder))
    return text


def restore_line_breaks(text: Column) -> Column:
    """Restore the line breaks replaced by ``mark_line_breaks``."""
    for line_break, placeholder in _LINE_BREAK_PLACEHOLDERS.items():
        text = replace(text, lit(placeholder), lit(line_break))
    return text


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of at most 18 digits, which always fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount to 2 decimal places; null if the text is invalid or the value overflows."""
    return when(is_number(text), text.try_cast(AMOUNT))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]``; null for other formats or invalid dates and times."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))
