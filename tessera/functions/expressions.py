"""Scalar column expressions. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publish-time layouts found in social-account insight exports, tried in this order.
PUBLISH_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(c: str | Column) -> Column:
    """The value, or null when it is NaN or infinite."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True when a double is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def lifetime_value(revenue: str | Column, cost: str | Column, rate: str | Column) -> Column:
    """``(revenue - cost) * rate / cost`` in double precision.

    Null when cost is 0 or any input is null; never infinite or NaN.
    """
    revenue, cost, rate = (_col(revenue).cast("double"), _col(cost).cast("double"),
                           _col(rate).cast("double"))
    value = F.try_divide((revenue - cost) * rate, cost)
    return finite_or_null(F.when(cost != 0, value))


def per_mille(numerator: str, denominator: str) -> Column:
    """``1000 * numerator / denominator`` in 64-bit integer arithmetic, truncated toward zero.

    Null when the denominator is 0 or either side is null.
    """
    return F.expr(f"(1000 * CAST({_quoted(numerator)} AS BIGINT)) div "
                  f"nullif(CAST({_quoted(denominator)} AS BIGINT), 0)")


def parse_timestamp(text: str | Column, formats=PUBLISH_TIME_FORMATS) -> Column:
    """Parse text into a wall-clock ``timestamp_ntz`` using the first format that fits.

    Leading and trailing blanks are removed. Text matching no format, impossible dates
    and null give null. ``try_to_timestamp`` only guards against text that would make the
    exact, zone-free ``to_timestamp_ntz`` fail.
    """
    trimmed = F.trim(_col(text))
    parsed = [F.when(F.try_to_timestamp(trimmed, F.lit(fmt)).isNotNull(),
                     F.to_timestamp_ntz(trimmed, F.lit(fmt)))
              for fmt in formats]
    return F.coalesce(*parsed)


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of the week: 1 is Monday, 7 is Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def threshold_label(probability: str | Column, cutoff: float = 0.5) -> Column:
    """1 when the probability is strictly above the cutoff, else 0; a missing probability gives null."""
    p = _col(probability)
    return F.when(is_missing(p), F.lit(None)).otherwise((p > F.lit(cutoff)).cast("bigint"))
