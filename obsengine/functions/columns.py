"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that holds a whole number of seconds: optional minus sign, digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Text that holds a plain decimal number such as '120000' or '259816.0',
# optionally signed and padded with spaces; no exponent, no 'NaN'.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# Text that holds a number as JSON or a program prints it, such as '-2.5' or '1.0E-4'.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Window bounds and other times are rendered as this text, in UTC.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_element(array, field: str) -> Column:
    """A field of the first array element; null for a null or empty array."""
    return F.get(_col(array), 0).getField(field)


def epoch_seconds(text) -> Column:
    """Whole epoch seconds from text; null unless the text is an integer."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def epoch_to_timestamp(text) -> Column:
    """Epoch seconds held as text to a timestamp (an instant, zone-free)."""
    return F.timestamp_seconds(epoch_seconds(text))


def format_time(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp in the session zone (UTC)."""
    return F.date_format(_col(ts), TIME_TEXT_FORMAT)


def value_range(hi, lo) -> Column:
    """max - min in the inputs' own type (float stays float)."""
    return _col(hi) - _col(lo)


def widen(c) -> Column:
    """Float to double, so equal floats subtract to exactly zero."""
    return _col(c).cast("double")


def parse_decimal(text, precision: int = 38, scale: int = 6) -> Column:
    """A decimal number held as text; null for null, empty or other text."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(f"decimal({precision},{scale})"))
