"""Exact rounding that avoids floating-point error.

Monetary amounts, rates and means are rounded half away from zero from their exact value. Dividing
doubles first would round values such as 1.005 in the wrong direction, and Spark's decimal division
would round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullif,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

INTEGER_DECIMAL = DecimalType(38, 0)

Amount = Column | int | Decimal


def percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """Return the count ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    part, total = _to_column(part), _to_column(total)
    numerator = F.abs(part) * (200 * 10**scale) + total
    scaled_percent = call_function("div", numerator, nullif(total, lit(0)) * 2)
    return when(part < 0, -scaled_percent).otherwise(scaled_percent) / 10**scale


def prorate(amount: Column | str, part: Amount, total: Amount, scale: int) -> Column:
    """Return ``amount * part / total`` as a rounded decimal, or null if ``total`` is 0.

    ``amount`` must be a decimal. The quotient is first truncated to ``scale + 1`` decimal places,
    which does not affect the rounded result.
    """
    scaled = _to_column(amount) * 10 ** (scale + 1) * lit(part)
    divisor = lit(total)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        DecimalType(28, 0)
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def rounded_quotient(total: Column | str, count: Column, scale: int) -> Column:
    """Divide a decimal ``total`` by a count and return the rounded result as a double."""
    return prorate(total, 1, count, scale).cast("double")


def rounded_mean(values: Column | str, scale: int) -> Column:
    """Aggregate values with at most ``scale`` decimal places into a mean rounded to that scale."""
    decimal_values = _to_column(values).cast(DecimalType(28, scale))
    return rounded_quotient(F.sum(decimal_values), F.count(decimal_values), scale)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
