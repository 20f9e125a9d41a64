"""Column functions that compute several values per text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.words import blocks

LONG, TEXT, DOUBLE, FLAG = pa.int64(), pa.string(), pa.float64(), pa.bool_()


def text_function(function: Callable[[pa.Array], dict[str, object]], **fields: pa.DataType) -> Callable[..., Column]:
    """A struct-valued column function of one text column.

    ``function`` gets a block of texts of bounded size and returns one array per field. The
    result is marked non-deterministic only so that the optimizer does not copy the call into
    filters; equal texts always give equal results.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        parts = []
        for start, end in blocks(texts):
            got = function(texts[start:end])
            parts.append(pa.StructArray.from_arrays([pa.array(got[n], t) for n, t in fields.items()], list(fields)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(fields.items())))

    evaluate.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(evaluate, from_arrow_schema(pa.schema(list(fields.items())))).asNondeterministic()


def quoted(name: str) -> str:
    """A column name as ``F.col`` takes it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def unused_name(df: DataFrame, stem: str) -> str:
    """A name for a working column that no column of ``df`` has; names differ in more than case."""
    taken = {c.lower() for c in df.columns}
    while stem in taken:
        stem += "_"
    return stem


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def others_apart(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``function`` of a table of documents see only their usual columns, whatever others the table has.

    The others travel along in one struct, so their names can neither clash with working columns nor need quoting. They
    come back in their places; a column that the function adds under the name of one replaces it.
    """
    @wraps(function)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        usual = [c for c in docs.columns if c in DOCUMENT_COLUMNS]
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not others:
            return function(docs, *args, **options)
        packed = F.struct(*[F.col(quoted(c)).alias(f"c{n}") for n, c in enumerate(others)]).alias("other_columns")
        done = function(docs.select(*usual, packed), *args, **options)
        added = [c for c in done.columns if c not in usual and c != "other_columns"]
        replaced = {c.lower() for c in added}
        place = {c: F.col(f"other_columns.c{n}").alias(c) for n, c in enumerate(others)} | {c: F.col(c) for c in usual}
        return done.select(*[place[c] for c in docs.columns if c.lower() not in replaced], *[F.col(c) for c in added])
    return run
