"""Numeric text checks and safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A chart date: "0" (a placeholder) or epoch milliseconds with at least four digits.
DATE_TEXT = r"\A(0|[0-9]{4,})\z"
# The last millisecond that a timestamp of four-digit years can hold.
LAST_DATE = 253_402_300_799_999


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double, null on a null or zero denominator."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def relative_range(high: Column, low: Column) -> Column:
    """``(high - low) / low`` of a bar, null when either is null or low is zero."""
    return ratio(as_double(high) - as_double(low), low)


def spread_over_bid(bid: Column, ask: Column) -> Column:
    """Entry spread ``(ask - bid) / bid``."""
    return ratio(ask - bid, bid)


def spread_over_ask(bid: Column, ask: Column) -> Column:
    """Exit spread ``(ask - bid) / ask``."""
    return ratio(ask - bid, ask)
