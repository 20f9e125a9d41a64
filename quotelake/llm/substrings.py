"""Removal of long passages that an earlier document already holds.

The edges of a de Bruijn graph over tokens are all windows of 50 consecutive words (k-mers); an
edge leads from its first 49 words to its last 49. A passage that repeats across documents is a path
that several documents walk. Writing out one row per edge would multiply the corpus, so edges are grouped
within each document, and the graph itself is neither built nor compacted:

1. Neighbouring edges of a document that share their minimizer (the eight consecutive words with
   the least hash inside the window) form one run. A run depends only on the words it spans, so
   the interior of a shared passage is cut into the same runs in every document.
2. Runs whose minimizer occurs in one document only cannot repeat and are set aside. The others
   are folded by content: a join brings every occurrence to the smallest document that holds the
   same run, and an independent digest taken at the source coordinates of each
   occurrence verifies that the words really agree.
3. Where a minimizer leads into different contents the documents part (a passage begins, ends or
   was edited there). Only these runs are expanded into single edges, which find their first
   document by an aggregate.
4. The surviving coordinates are joined to the texts, and the words they cover are cut out.

The number of rows is linear in the corpus: copies of a passage fold onto a source and are never
paired with one another.

Defined cases: a window counts as repeated only if it starts in a document with a smaller doc_id,
so the first document keeps its text, and so does a passage repeated within one document. Null,
empty and short texts lose nothing. Documents without an id are left alone and are no source; rows
that share an id are taken as one document. Equal results come from any row order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.columns import LONG, TEXT, others_apart
from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.words import Rolling, Words, blocks, covered, mix, sums_between
from quotelake.tables import table_path

WINDOW = 50
MINIMIZER = 8
CHECK_BASE = 0xD6E8FEB86659FD93
PLACE_BITS = 28

RUN_FIELDS = pa.schema([("minimizer", LONG), ("content", LONG), ("digest", LONG), ("doc_id", LONG),
                        ("start", pa.int32()), ("n", pa.int16())])
EDGE_FIELDS = pa.schema([("edge", LONG), ("digest", LONG), ("doc_id", LONG), ("start", pa.int32())])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _hashes(w: Words) -> tuple[Rolling, Rolling]:
    ids = w.hashes()
    return Rolling(ids), Rolling(mix(ids ^ np.uint64(CHECK_BASE)), CHECK_BASE)


def _runs(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    w = Words(texts)
    at = w.windows(WINDOW)
    if not len(at):
        return pa.RecordBatch.from_pylist([], RUN_FIELDS)
    main, check = _hashes(w)
    place = np.arange(len(w.start) - MINIMIZER + 1)
    least = main.of(place, place + MINIMIZER)
    low = np.uint64((1 << PLACE_BITS) - 1)
    chosen = (_sliding_min(least & ~low | place.astype(np.uint64), WINDOW - MINIMIZER + 1)[at] & low).astype(np.int64)
    fresh = np.ones(len(at), bool)
    fresh[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)
    heads = np.flatnonzero(fresh)
    n = np.diff(np.append(heads, len(at)))
    start = at[heads]
    end = start + n + WINDOW - 1
    text = np.searchsorted(w.first, start, "right") - 1
    columns = [least[chosen[heads]].view(np.int64), main.of(start, end).view(np.int64), check.of(start, end).view(np.int64),
               doc_ids.take(pa.array(text)), start - w.first[text], n]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, RUN_FIELDS)], schema=RUN_FIELDS)


def _edges(doc_ids: pa.Array, texts: pa.Array, runs: pa.Array) -> pa.RecordBatch:
    """The single windows of the given runs."""
    w = Words(texts)
    main, check = _hashes(w)
    parts, n = runs.flatten().field("start"), runs.flatten().field("n")
    text = np.repeat(np.arange(len(texts)), np.asarray(runs.value_lengths()))
    n = np.asarray(n, np.int64)
    first = np.asarray(parts, np.int64) + w.first[text]
    start = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    text = np.repeat(text, n)
    columns = [main.of(start, start + WINDOW).view(np.int64), check.of(start, start + WINDOW).view(np.int64),
               doc_ids.take(pa.array(text)), start - w.first[text]]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, EDGE_FIELDS)], schema=EDGE_FIELDS)


def _by_block(function, *names: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch["text"]):
                yield function(*[batch[name][start:end] for name in names])
    return run


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Coordinates (doc_id, start, n) of runs of n windows, from word ``start``, that a document with
    a smaller doc_id holds as well."""
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    runs = staged(texts.mapInArrow(_by_block(_runs, "doc_id", "text"), from_arrow_schema(RUN_FIELDS)), "runs")
    # small tables are stored before they meet the runs, so that a join can split a minimizer of many runs
    shared = staged(runs.groupBy("minimizer").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .filter("a < b").select("minimizer"), "shared-minimizers")
    walked = staged(runs.join(shared, "minimizer", "left_semi"), "shared-runs")
    contents = walked.groupBy("minimizer", "content").agg(
        F.min("doc_id").alias("source"), (F.min("digest") == F.max("digest")).alias("verified"))
    branches = (contents.groupBy("minimizer").agg(F.count(F.lit(1)).alias("contents"), F.min("verified").alias("sure"))
                .select("minimizer", ((F.col("contents") > 1) | ~F.col("sure")).alias("branching")))
    paths = staged(contents.join(branches, "minimizer"), "paths")
    placed = staged(
        walked.join(paths, ["minimizer", "content"])
        .withColumn("repeated", F.col("verified") & (F.col("source") < F.col("doc_id")))
        .filter("repeated or branching").select("doc_id", "start", "n", "repeated"), "placed-runs")
    wanted = placed.filter(~F.col("repeated")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    edges = staged(texts.join(wanted, "doc_id").mapInArrow(
        _by_block(_edges, "doc_id", "text", "runs"), from_arrow_schema(EDGE_FIELDS)), "edges")
    first = (edges.groupBy("edge", "digest").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
             .filter("source < last").drop("last"))
    single = edges.join(first, ["edge", "digest"]).filter("source < doc_id")
    return (placed.filter("repeated").select("doc_id", "start", "n")
            .union(single.select("doc_id", "start", F.lit(1).cast("short"))))


def _removed(w: Words, runs: pa.Array) -> np.ndarray:
    """Which words of a block the given runs of windows cover."""
    runs = runs.fill_null([]) if runs.null_count else runs
    text = np.repeat(np.arange(len(w.count)), np.asarray(runs.value_lengths()))
    flat = runs.flatten()
    start = np.asarray(flat.field("start"), np.int64) + w.first[text]
    return covered(start, np.asarray(flat.field("n"), np.int64) + WINDOW - 1, len(w.start))


def _cut_words(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove covered words from each text, and describe what is left."""
    parts = []
    for a, b in blocks(texts):
        w = Words(texts[a:b])
        gone = _removed(w, runs[a:b])
        # a removed word takes the white space after it along; other bytes stay as they are
        next_word = np.append(w.start[1:], len(w.data))
        if len(w.start):
            next_word = np.minimum(next_word, np.repeat(w.offsets[1:], w.count))
        change = np.zeros(len(w.data) + 1, np.int64)
        np.add.at(change, w.start[gone], 1)
        np.add.at(change, next_word[gone], -1)
        stay = np.cumsum(change[:-1]) == 0
        kept = w.data[stay].tobytes()
        cuts = np.concatenate([[0], np.cumsum(w.per_text(stay))]).tolist()
        left = [kept[i:j] for i, j in zip(cuts, cuts[1:])]
        missing = np.asarray(texts[a:b].is_null())
        parts.append(pa.StructArray.from_arrays([
            pa.array(w.count, LONG), pa.array(sums_between(gone, w.first), LONG),
            pa.array([hashlib.sha256(b" ".join(x.split())).hexdigest() for x in left], TEXT),
            pa.array([x.decode() for x in left], TEXT, mask=missing)], CUT_FIELDS.names))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(CUT_FIELDS)))


CUT_FIELDS = pa.schema([("n_words", LONG), ("n_removed", LONG), ("kept_sha256", TEXT), ("kept_text", TEXT)])
_cut_words.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
cut_words = F.arrow_udf(_cut_words, from_arrow_schema(CUT_FIELDS)).asNondeterministic()


@others_apart
def remove_repeated(docs: DataFrame, into: str = "cut") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_removed, kept_sha256 (of the kept words
    joined by single spaces) and kept_text (the text without the removed words)."""
    prepare_text(docs.sparkSession)
    runs = (repeated_windows(docs).groupBy(F.col("doc_id").alias("_cut_id"))
            .agg(F.collect_list(F.struct("start", "n")).alias("_cut_runs")))
    return (docs.join(runs, docs["doc_id"] == F.col("_cut_id"), "left")
            .select(*[docs[c] for c in docs.columns if c != into], cut_words(docs["text"], "_cut_runs").alias(into)))


@others_apart
def without_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document holds, and without documents of which nothing is left."""
    cut = remove_repeated(docs, "cut").filter("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    changed = F.col("cut.n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, F.col("cut.kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.drop("cut")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages of 50 words or more that earlier documents hold."""
    docs = prepare_text(spark).read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept_sha256")
