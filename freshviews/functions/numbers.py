"""Strict checks for numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number with an optional exponent: no type suffixes, hexadecimal digits or names like NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def text_to_double(text: Column) -> Column:
    """Parse text as a double; null when it is not a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def text_is_finite_number(text: Column) -> Column:
    """True when the text reads as a finite number."""
    return F.coalesce(is_finite(text_to_double(text)), F.lit(False))


def text_to_long(text: Column) -> Column:
    """Parse text as a 64-bit integer; null unless it is a plain integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("long"))


def text_is_integer(text: Column) -> Column:
    """True when the text is a plain integer that fits in 64 bits."""
    return text_to_long(text).isNotNull()
