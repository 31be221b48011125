"""Tokenisers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the classic tokeniser keeps: ASCII letters, ASCII digits and the
# six ASCII white-space characters (space, tab, newline, vertical tab, form
# feed, carriage return), which is Java's \s class. Everything else is deleted.
CLASSIC_DELETE_PATTERN = r"[^\sa-zA-Z0-9]"

# Unicode-aware tokens: maximal runs of letters, marks and decimal digits.
UNICODE_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def classic_tokens(text: Column) -> Column:
    """Delete non-ASCII-alphanumeric characters, lower-case, trim spaces, split on every single space.

    Empty pieces are kept, tabs and newlines stay inside tokens, ``''`` gives one
    empty token and NULL gives NULL (no tokens after ``explode``).
    """
    cleaned = F.trim(F.lower(F.regexp_replace(text, CLASSIC_DELETE_PATTERN, "")))
    return F.when(text.isNotNull(), F.split(cleaned, " ", -1))


def simple_lower(text: Column) -> Column:
    """Lower-case by Unicode simple case mapping.

    Spark's ``lower`` applies full case mapping, which differs from the simple
    one in exactly two places: capital I with dot above becomes two code points,
    and capital sigma becomes final sigma at the end of a word. Mapping those two
    characters first makes the result the simple mapping.
    """
    return F.lower(F.translate(text, "Σİ", "σi"))


def unicode_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, marks and decimal digits of the simply lower-cased text."""
    return F.regexp_extract_all(simple_lower(text), F.lit(UNICODE_TOKEN_PATTERN), 0)
