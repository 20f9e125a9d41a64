"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items; an item with fewer
words is one pattern. For patterns of one length, a table gives for every block of two words how far
the window may jump because no pattern holds that block later (most blocks occur in no pattern, so
most of a text is skipped). Where the jump is zero the block is the end of some pattern: its bucket
lists the patterns to try, and comparing the words themselves decides.

Texts are searched where they lie; only the patterns travel, as tables of bounded size. A benchmark
larger than ``BLOCK_CHARS`` is searched in several blocks, up to ``BLOCKS_AT_ONCE`` in one pass over
the documents. What the blocks find is merged within each row, so a row's result depends on its text alone.

Defined cases: null and wordless texts have no hits, null and wordless items no patterns; repeated
items count once per item_id, and a missing item_id counts as the empty string. An empty benchmark or
an empty table of documents gives no hits. Passages of any number of documents and of any length are
found wherever they stand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import LONG, TEXT, others_apart, text_function
from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.words import ALPHANUMERIC, Words, covered, mix
from quotelake.tables import table_path

WINDOW = 10
BLOCK_CHARS = 1_000_000
BLOCKS_AT_ONCE = 4
"""Blocks whose tables a worker holds at a time; between passes the documents are stored with their hits."""
TABLE_BITS = 18
LANE = 256
"""Window positions that one search walks; a longer text is walked by several at once."""

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def item_words(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z in lower case."""
    return WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))


class PatternTables:
    """Shift table and suffix buckets of all patterns of one length."""

    def __init__(self, patterns: list[tuple[bytes, ...]], owners: list[list[str]]):
        self.patterns, self.owners = patterns, owners
        self.length = len(patterns[0])
        self.block = min(2, self.length)
        ids = Words(pa.array([b" ".join(p).decode() for p in patterns]), ALPHANUMERIC).hashes()
        slots = self.slots(ids.reshape(-1, self.length))
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.uint16)
        for column in range(slots.shape[1]):
            np.minimum.at(self.shift, slots[:, column], self.length - self.block - column)
        self.order = np.argsort(slots[:, -1], kind="stable")
        self.suffix = slots[self.order, -1]

    def slots(self, ids: np.ndarray) -> np.ndarray:
        """Table slot of every block of consecutive words along the last axis."""
        key = ids if self.block == 1 else ids[..., :-1] * np.uint64(3) + ids[..., 1:]
        return (mix(key) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, w: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and pattern numbers of all occurrences in a block of texts."""
        windows = np.maximum(w.count - self.length + 1, 0)
        lanes = -(-windows // LANE)
        text = np.repeat(np.arange(len(lanes)), lanes)
        at = w.first[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        until = np.minimum(at + LANE, (w.first[:-1] + windows)[text])
        slots = self.slots(ids) if len(ids) >= self.block else np.zeros(0, np.int64)
        found = [np.zeros(0, np.int64)]
        while len(at):
            jump = self.shift[slots[at + self.length - self.block]]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            open_ = at < until
            at, until = at[open_], until[open_]
        places = np.concatenate(found)
        ends = slots[places + self.length - self.block]
        low, high = np.searchsorted(self.suffix, ends), np.searchsorted(self.suffix, ends, "right")
        tries = high - low
        place = np.repeat(places, tries)
        number = self.order[np.repeat(low - (np.cumsum(tries) - tries), tries) + np.arange(tries.sum())]
        raw, start, end = w.data, w.start, w.end
        same = np.fromiter((all(raw[start[p + k]:end[p + k]].tobytes() == word for k, word in enumerate(self.patterns[n]))
                            for p, n in zip(place.tolist(), number.tolist())), bool, len(place))
        return place[same], number[same]


def compile_patterns(items: list[tuple[str, str | None]]) -> list[PatternTables]:
    """Search tables for all patterns of ``items`` (item_id, text), one for each pattern length."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for name, text in items:
        words = item_words(text)
        for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
            owners[tuple(words[i : i + WINDOW])].add(name)
    by_length: dict[int, list[tuple[bytes, ...]]] = defaultdict(list)
    for pattern in sorted(owners):
        by_length[len(pattern)].append(pattern)
    return [PatternTables(group, [sorted(owners[p]) for p in group]) for group in by_length.values()]


def _finder(tables: list[PatternTables]):
    def find(texts: pa.Array) -> dict[str, object]:
        w = Words(texts, ALPHANUMERIC, lower=True)
        ids = w.hashes()
        hit = np.zeros(len(ids), bool)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for table in tables:
            place, number = table.search(w, ids)
            hit |= covered(place, table.length, len(ids))
            text = np.searchsorted(w.first, place, "right") - 1
            for t, n in set(zip(text.tolist(), number.tolist())):
                items[t].update(table.owners[n])
        at = np.flatnonzero(hit)
        text = np.searchsorted(w.first, at, "right") - 1
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        return {"n_words": w.count, "hits": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(at - w.first[text], LONG)),
                "items": [sorted(x) for x in items]}
    return text_function(find, n_words=LONG, hits=pa.list_(LONG), items=pa.list_(TEXT))


def benchmark_finders(benchmark: DataFrame) -> Iterator:
    """One column function per block of the benchmark (item_id, text); at least one."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for n in range(n_blocks):
        yield _finder(compile_patterns([tuple(r) for r in items.filter(block == n).collect()]))


@others_apart
def find_benchmark(docs: DataFrame, benchmark: DataFrame, into: str = "found") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, hits (positions of words inside any
    occurrence) and items (ids of the items that occur, sorted)."""
    prepare_text(docs.sparkSession)
    merged = lambda parts, field: F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{part}.{field}") for part in parts]))))
    columns = docs.columns
    for n, finders in enumerate(batched(benchmark_finders(benchmark), BLOCKS_AT_ONCE)):
        parts = [f"_{into}_{k}" for k in range(len(finders))]
        docs = (staged(docs, "benchmark-hits") if n else docs).withColumns({part: finder("text") for part, finder in zip(parts, finders)})
        parts += [into] if n else []
        docs = docs.select(*columns, F.struct(F.col(f"{parts[0]}.n_words").alias("n_words"), merged(parts, "hits").alias("hits"),
                                              merged(parts, "items").alias("items")).alias(into))
    return docs


@others_apart
def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    return find_benchmark(docs, benchmark, "found").filter("size(found.hits) = 0").drop("found")


def decontamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items seen."""
    prepare_text(spark)
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    found = find_benchmark(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"))
