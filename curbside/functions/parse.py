"""Parsing feed text into typed values.

Time text: a date, 'T' or a space, a time with an optional fraction, then an
optional zone: 'Z', ' UTC', '+HH' or '+HH:MM' (or '-').  No zone means UTC.
All forms of one instant give the same value.  Numbers: decimal or exponent
notation.  Anything else does not parse and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
             r"(Z| UTC|[+-]\d{2}(:\d{2})?)?$")
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_timestamp(text: Column) -> Column:
    """UTC instant of a time text, or NULL when it is not of the accepted
    form or names no real time (such as February 30)."""
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp")).otherwise(
        F.lit(None).cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Double of a decimal or exponent-notation text, else NULL."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double")).otherwise(
        F.lit(None).cast("double"))
