"""Column functions for identifiers and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS, so \s covers every Unicode white-space character,
# not only the ASCII space that Spark's trim removes.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Decimal text: optional sign, digits, optional fraction of any scale.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def clean_identifier(c: Column) -> Column:
    """Symbol or series id as matched everywhere: stripped, then upper-cased."""
    return F.upper(strip_unicode(c))


# Provider numbers: decimal text, also without digits on one side of the point, or with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_double(c: Column) -> Column:
    """Provider number text as a double: empty, ``nan`` and junk are null; infinities are kept."""
    t = F.trim(c)
    infinite = F.lower(t).rlike(r"^[+-]?inf(inity)?$")
    return F.when(t.rlike(NUMBER_PATTERN) | infinite, t.try_cast("double"))


def text_to_truncated_long(c: Column) -> Column:
    """Volume text truncated toward zero (``1200.9999999`` gives 1200); empty or junk is null.

    Plain decimals keep every digit: only the part before the point is read. Numbers with an
    exponent go through a double.
    """
    t = F.trim(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(t.rlike(NUMBER_PATTERN), F.when(t.rlike("[eE]"), t.try_cast("double").try_cast("bigint")).otherwise(plain))
