"""Id conversions between the stored forms (doubles, text) and 64-bit integers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal integer text, as a BIGINT id is written.
_INTEGER_TEXT = r"^-?[0-9]+\z"
# Text of a double as a JVM writes it: 11101.0, 1.00111E7, 2.305843022458855E18.
_DOUBLE_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# 2^63 as a double; doubles at or above it (or below -2^63) have no 64-bit integer.
_TWO_POW_63 = 9.223372036854775808e18


def id_from_double(value: Column) -> Column:
    """The integer a stored double id equals; NaN, infinities and fractions give null."""
    whole = value.isNotNull() & ~F.isnan(value) & (value == F.floor(value))
    in_range = (value >= -_TWO_POW_63) & (value < _TWO_POW_63)
    return F.when(whole & in_range, value.cast("bigint"))


def id_from_digits(text: Column) -> Column:
    """The integer that decimal digits with an optional minus denote; any other text gives null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def double_names_any(value: Column, ids: Collection[int]) -> Column:
    """Whether a stored double id is what one of ``ids`` rounds to; null matches none."""
    return F.coalesce(value.isin([float(i) for i in ids]), F.lit(False))


def text_names_any(text: Column, ids: Collection[int]) -> Column:
    """Whether an id text names one of ``ids``: digits exactly, a double's text after rounding."""
    exact = id_from_digits(text).isin(list(ids))
    rounded = F.when(text.rlike(_DOUBLE_TEXT), double_names_any(text.try_cast("double"), ids))
    return F.coalesce(F.when(text.rlike(_INTEGER_TEXT), exact).otherwise(rounded), F.lit(False))


def id_from_text(text: Column) -> Column:
    """The integer an id text denotes: plain digits as written, or the text of a whole double.

    Text with surrounding spaces, a fraction, or a value outside 64 bits gives null.
    """
    as_double = text.try_cast("double")
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint")).when(
        text.rlike(_DOUBLE_TEXT), id_from_double(as_double)
    )


def id_to_text(value: Column) -> Column:
    """An integer id as decimal text: digits with an optional minus, no fraction or exponent."""
    return value.cast("bigint").cast("string")


# From here on neighbouring integers can have the same nearest double.
FIRST_ROUNDED = 1 << 53


def may_be_rounded(value: Column) -> Column:
    """Whether an integer id is so large that storing it as a double can have changed it."""
    return (value >= FIRST_ROUNDED) | (value <= -FIRST_ROUNDED)
