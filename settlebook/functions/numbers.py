"""Exact decimal arithmetic. Every result is rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullifzero,
    when,
)

MONEY_TYPE = "decimal(28,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a bigint, truncated toward zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def decimal_divide(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Return the quotient as ``decimal(precision, scale)``, or null if the divisor is zero.

    Spark's decimal division already rounds to an inferred scale, so rounding its result causes
    double rounding. Truncating one digit past the target scale keeps enough to round correctly.
    """
    scale_factor = Decimal(10) ** (scale + 1)
    scaled_quotient = integer_divide(dividend * lit(scale_factor), nullifzero(divisor))
    return (scaled_quotient * lit(1 / scale_factor)).cast(
        f"decimal({precision},{scale})"
    )


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return ``100 * part / total``, or null if the total is zero."""
    return decimal_divide(part * 100, total, 3 + places, places)


def exact_mean(value: Column | str, precision: int, scale: int) -> Column:
    """Aggregate function: return the decimal mean of the non-null values."""
    return decimal_divide(F.sum(value), count(value), precision, scale)


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: sum the amounts that satisfy ``where``; null if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount if where is None else when(where, amount)).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))
