"""Conversions between CSV string values and numbers or booleans."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

# A number format with enough optional decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 340


def is_number(text: Column) -> Column:
    """Check that the text is a decimal number. A cast alone would accept ``12d`` and `` 3``."""
    return text.rlike(_DECIMAL_PATTERN)


def is_boolean(text: Column) -> Column:
    """Check that the text is true or false. A cast alone would accept ``Y`` and ``1``."""
    return (F.octet_length(text) <= len("false")) & text.rlike(_BOOLEAN_PATTERN)


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast the text to ``double`` or ``boolean``, returning null for invalid values."""
    is_valid = {"double": is_number, "boolean": is_boolean}[data_type]
    return F.when(is_valid(text), text.try_cast(data_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def format_plain_decimal(number: Column) -> Column:
    """Format a double at full precision without scientific notation; NaN becomes null.

    Casting is several times faster than ``format_number``, so the latter is only used for values
    that a cast would render in scientific notation.
    """
    magnitude = F.abs(number)
    can_cast = (
        magnitude.between(0.001, 9_999_999) | (magnitude == 0) | (magnitude == math.inf)
    )
    formatted = F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT))
    return F.when(can_cast, number.cast("string")).when(magnitude < math.inf, formatted)
