"""Expressions for numbers stored as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

from askloom.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_GUARD_DIGITS = 8
COUNT_UPPER_BOUND = 2.0**64


def safe_number(text: ColumnOrName) -> Column:
    """Parse a decimal literal as a double; null if it is invalid or not finite.

    Spark's cast alone is too lenient: it accepts ``12d``, ``NaN`` and ``1e999``.
    """
    text = as_column(text).cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def safe_number_sql(column: str) -> str:
    """Build the Spark SQL equivalent of ``safe_number`` for a string column."""
    number = f"TRY_CAST({column} AS DOUBLE)"
    is_number = (
        f"{column} RLIKE r'{_DECIMAL_PATTERN}' AND ABS({number}) < DOUBLE('Infinity')"
    )
    return f"CASE WHEN {is_number} THEN {number} END"


def safe_mean(column: ColumnOrName) -> Column:
    """Aggregate the mean of finite values, even when their sum overflows a double."""
    rescaled_mean = avg(as_column(column) / COUNT_UPPER_BOUND) * COUNT_UPPER_BOUND
    return when(F.abs(avg(column)) < math.inf, avg(column)).otherwise(rescaled_mean)


def round_measure(value: ColumnOrName, digits: int | None) -> Column:
    """Round half away from zero to ``digits`` decimal places; ``None`` disables rounding.

    Floating-point error depends on summation order. Rounding with guard digits first removes it,
    so that a mean exactly on a tie rounds the same way regardless of partitioning.
    """
    if digits is None:
        return as_column(value)
    return F.round(F.round(value, digits + _GUARD_DIGITS), digits)
