"""Ordered rule lists compiled to columns.

A rule is a ``(code, predicate)`` pair. The same list compiles either to the first matching
code (stream routing stops at the first reason) or to every matching code (batch contracts
report all violations at once). A predicate that evaluates to null does not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_match(rules: Sequence[Rule]) -> Column:
    """The code of the first rule whose predicate is true, else null."""
    chain = None
    for code, predicate in rules:
        chain = F.when(predicate, F.lit(code)) if chain is None else chain.when(predicate, F.lit(code))
    return chain if chain is not None else F.lit(None).cast("string")


def all_matches(rules: Sequence[Rule]) -> Column:
    """Codes of every rule whose predicate is true, in rule order; empty when none."""
    codes = [F.when(F.coalesce(predicate, F.lit(False)), F.lit(code)) for code, predicate in rules]
    return F.array_compact(F.array(*codes))


def any_null(columns: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | c.isNull()
    return out


def not_finite(c: Column) -> Column:
    """True for NaN and for either infinity."""
    return F.isnan(c) | (c == float("inf")) | (c == float("-inf"))


def computed_once(df, name: str, expr: Column):
    """``df`` with ``expr`` added as column ``name``, evaluated once per row.

    The value is produced by a generator, which the optimizer does not inline into later
    filters or projections; costly expressions (JSON parsing, zone conversion) are then not
    repeated in every predicate that reads them.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
