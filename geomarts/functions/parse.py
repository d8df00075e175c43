"""Strict readers for the text fields of raw events and the city file.

Malformed text becomes NULL instead of failing the job (Spark 4 runs in ANSI
mode, where a plain cast of bad text raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a line break there.
# A usable event time: date, a space or 'T', clock time, optional fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# A whole number: optional minus, ASCII digits.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
# A decimal number once its comma is a point: optional minus, digits, at most one point.
DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def event_time(text: Column) -> Column:
    """Read event-time text as a UTC ``timestamp_ntz``; anything else is NULL."""
    usable = text.rlike(EVENT_TIME_PATTERN)
    return F.when(usable, F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def strip_space(text: Column) -> Column:
    """Remove white space around a value."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def whole_number(text: Column) -> Column:
    """Read text with white space around it as a bigint; anything else is NULL."""
    bare = strip_space(text)
    return F.when(bare.rlike(WHOLE_NUMBER_PATTERN), bare.try_cast("bigint"))


def decimal_comma(text: Column) -> Column:
    """Read a number written with a decimal comma as a double; anything else is NULL."""
    dotted = F.regexp_replace(text, ",", ".")
    return F.when(dotted.rlike(DECIMAL_PATTERN), dotted.try_cast("double"))
