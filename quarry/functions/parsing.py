"""Lenient and strict parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Surrounding white space is ignored.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT32_PATTERN = r"^[+-]?[0-9]+$"


def stripped(text: Column) -> Column:
    """Text without leading and trailing ASCII white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def lenient_double(text: Column) -> Column:
    """The number a text holds, or NULL when it is not a finite decimal number.

    NULL, empty text, currency signs, thousands separators, words, NaN and
    infinity give NULL; so do literals that overflow a double.
    """
    s = stripped(text)
    value = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(is_finite(value), value)


def price_reject_reason(text: Column) -> Column:
    """Why a price text does not parse: 'null', 'empty' or 'unparseable'; NULL when it parses."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(stripped(text) == "", F.lit("empty"))
        .when(lenient_double(text).isNull(), F.lit("unparseable"))
    )


def strict_int(text: Column) -> Column:
    """A valid 32-bit decimal integer, else NULL."""
    return F.when(text.rlike(INT32_PATTERN), text.try_cast("int"))


def strict_boolean(text: Column) -> Column:
    """``true`` / ``false`` in any case, else NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
