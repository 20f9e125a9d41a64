"""Phrases that occur together more often than chance, the best of every language.

A phrase of two to five words is scored by its weakest cut: how often it occurs, against what the counts of
its two parts let expect. The best phrases are found by growing prefixes word by word and giving up branches
early. A prefix whose first word occurs f times among n words cannot grow into a phrase that scores more
than 1000 * n / f, because the whole phrase is never more frequent than the part behind the cut. Prefixes
are therefore expanded in order of that bound: all pairs are counted first, the score that the best of them
reach sets how far the frontier is expanded, and if too few phrases survive above it, the frontier moves on to
lower bounds, until the last wanted phrase of each language, ties included, scores more than any
branch left closed. Branches below ``MIN_COUNT`` occurrences are closed for good.

Pairs, triples and longer phrases are counted in one pass over the texts each. Words and phrases are 64-bit hashes in
NumPy arrays; counts are added up in every task before they are shuffled, so a phrase that makes up a third of a corpus
costs no more than another. The prefixes to expand reach the tasks as a bit map of fixed size (``FILTER_BITS``), which
may let others pass but never loses one; their counts fall away in the join with the exact table. Phrase texts are read
only for phrases on the frontier.

Defined cases: null texts are empty, null languages are ``und``; repeated rows count each time; ties are ordered by count and
then by the bytes of the phrase; an empty table, or one without frequent phrases, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.words import Words, blocks, mix
from quotelake.tables import table_path

MAX_WORDS = 5
MIN_COUNT = 100
BEST = 2000
FILTER_BITS = 26
"""The bit map of prefixes has 2**26 bits (8 MB), whatever the size of the corpus."""
TALLY_ROWS = 1 << 20
"""Distinct phrases that a task adds up in memory before it passes them on."""
SPARE = 2
"""The first frontier reaches down to the score of the pair at SPARE times the wanted rank, as some pairs are dropped."""
WIDEN = 16
"""How much lower the score bound of the frontier is set when too few phrases survive above it."""

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~SEPARATOR
INSIDE[[0x20, 0x09]] = False


def _turn(x: np.ndarray) -> np.ndarray:
    return (x << np.uint64(13)) | (x >> np.uint64(51))


def _turn_back(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(13)) | (x << np.uint64(51))


class Pieces:
    """The words of a block of texts, and the pieces that separators cut the texts into.

    Word hashes are mixed with ``seeds``, one for the language of each text, so that equal words of two languages differ.
    """

    def __init__(self, seeds: np.ndarray, texts: pa.Array):
        self.words = w = Words(texts, INSIDE, lower=True)
        text = w.text_of_word()
        self.seeds = seeds[text]
        self.ids = mix(w.hashes() ^ self.seeds)
        breaks = np.cumsum(SEPARATOR[w.data]) if len(w.data) else np.zeros(0, np.int64)
        self.piece = breaks[w.start] + text

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all stretches of ``length`` words inside one piece, and the hashes of these stretches."""
        n = max(0, len(self.ids) - length + 1)
        at = np.flatnonzero(self.piece[:n] == self.piece[length - 1 : length - 1 + n])
        found = self.ids[at]
        for k in range(1, length):
            found = _turn(found) ^ self.ids[at + k]
        return at, found

    def neighbour(self, at: np.ndarray, step: int) -> np.ndarray:
        """The word ``step`` places from each of ``at``, 0 where the piece ends first; signed, as Spark compares them."""
        other = at + step
        inside = (other >= 0) & (other < len(self.ids))
        other = np.where(inside, other, at)
        return np.where(inside & (self.piece[other] == self.piece[at]), self.ids[other], np.uint64(0)).view(np.int64)

    def text(self, at: int, length: int) -> str:
        w = self.words
        return b" ".join(w.data[w.start[i] : w.end[i]].tobytes() for i in range(at, at + length)).decode()


def phrase_hash(words: Column) -> Column:
    """The hash of a phrase from the array of its word hashes, as ``Pieces`` computes it."""
    turned = lambda x: F.shiftleft(x, 13).bitwiseOR(F.shiftrightunsigned(x, 51))
    return F.aggregate(words, F.lit(0).cast("long"), lambda found, word: turned(found).bitwiseXOR(word))


Table = dict[str, np.ndarray]
REDUCE = {"n": np.add, "before_min": np.minimum, "before_max": np.maximum, "after_min": np.minimum, "after_max": np.maximum}


def combined(columns: Table) -> Table:
    """One row for each ``key``: counts added, extremes kept, of other columns the first value."""
    order = np.argsort(columns["key"], kind="stable")
    key = columns["key"][order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    return {name: REDUCE[name].reduceat(x[order], first) if name in REDUCE and len(first) else x[order[first]] for name, x in columns.items()}


def tallied(docs: DataFrame, schema: str, find: Callable[[Pieces], Iterator[Table]]) -> DataFrame:
    """What ``find`` gets from the texts of ``docs`` (seed, text), rows of equal key combined in every task."""
    names = [field.split()[0] for field in schema.split(", ")]

    def batch_of(tables: list[Table]) -> pa.RecordBatch:
        table = combined({name: np.concatenate([t[name] for t in tables]) for name in tables[0]})
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in map(table.get, names)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Table] = []
        for batch in batches:
            seeds, texts = np.asarray(batch.column(0)).view(np.uint64), batch.column(1)
            for start, end in blocks(texts):
                held += [combined(t) for t in find(Pieces(seeds[start:end], texts[start:end]))]
                if sum(len(t["key"]) for t in held) > TALLY_ROWS:
                    yield batch_of(held)
                    held = []
        if held:
            yield batch_of(held)

    return docs.select("seed", "text").mapInArrow(run, schema)


class HashFilter:
    """A bit map of fixed size that holds at least the values of ``hashes``, a table with the column ``hash``."""

    def __init__(self, hashes: DataFrame):
        slot = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
        words = hashes.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
        table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        table[np.asarray(words["place"])] = np.asarray(words["bits"])
        self.shared = hashes.sparkSession.sparkContext.broadcast(table.tobytes())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & np.uint64((1 << FILTER_BITS) - 1)
        words = np.frombuffer(self.shared.value, np.uint64)[(slot >> np.uint64(6)).astype(np.int64)]
        return (words >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_words(docs: DataFrame) -> DataFrame:
    """How often every word occurs: seed (its language's), hash, n."""
    def find(pieces: Pieces) -> Iterator[Table]:
        yield {"key": pieces.ids, "seed": pieces.seeds, "n": np.ones(len(pieces.ids), np.int64)}

    return tallied(docs, "key long, seed long, n long", find).groupBy("seed", F.col("key").alias("hash")).agg(F.sum("n").alias("n"))


def grow(docs: DataFrame, prefixes: DataFrame, endings: HashFilter, steps: int = 1) -> list[DataFrame]:
    """All frequent phrases that are one of ``prefixes`` and one word more, then those with two words more, up to ``steps``.

    One table for each length, counted in one pass over the texts, with the same columns as ``prefixes``:
    seed, words (hashes), counts (of the phrase's own prefixes, from one word up), n and hash. ``endings`` holds
    the frequent words when pairs are grown, and the frequent pairs when longer phrases are: no phrase is more frequent than
    its last two words, so most rare ones are passed over before they are counted.
    """
    known = HashFilter(prefixes)
    given = (prefixes.select(F.size("words").alias("length")).first() or {"length": MAX_WORDS})["length"]

    def find(pieces: Pieces) -> Iterator[Table]:
        for length in range(given + 1, given + steps + 1):
            at, whole = pieces.phrases(length)
            last = pieces.ids[at + length - 1]
            kept = endings.holds(last if length == 2 else _turn(pieces.ids[at + length - 2]) ^ last)
            at, whole, last = at[kept], whole[kept], last[kept]
            prefix = start = _turn_back(whole ^ last)
            for place in range(length - 2, given - 1, -1):
                start = _turn_back(start ^ pieces.ids[at + place])
            kept = known.holds(start)
            yield {"key": whole[kept], "prefix": prefix[kept], "last": last[kept], "n": np.ones(kept.sum(), np.int64)}

    counted = (tallied(docs, "prefix long, last long, n long", find).groupBy("prefix", "last").agg(F.sum("n").alias("times"))
               .filter(F.col("times") >= MIN_COUNT))
    if steps > 1:
        counted = staged(counted, "counts")
    levels = [prefixes]
    for _ in range(steps):
        levels.append(staged(counted.join(levels[-1], F.col("prefix") == F.col("hash")).select(
            "seed", F.concat("words", F.array("last")).alias("words"), F.concat("counts", F.array("n")).alias("counts"),
            F.col("times").alias("n")).withColumn("hash", phrase_hash(F.col("words"))), "phrases"))
    return levels[1:]


def look_up(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Count, text and neighbours of the phrases in ``wanted`` (hash) wherever they stand in ``docs``.

    ``same_neighbour`` tells that every occurrence has the same word before it, or every one the same word after it.
    """
    known = HashFilter(wanted)

    def find(pieces: Pieces) -> Iterator[Table]:
        for length in range(2, MAX_WORDS + 1):
            at, whole = pieces.phrases(length)
            kept = known.holds(whole)
            at, whole = at[kept], whole[kept]
            before, after = pieces.neighbour(at, -1), pieces.neighbour(at + length - 1, 1)
            found = combined({"key": whole, "at": at, "n": np.ones(len(at), np.int64), "before_min": before, "before_max": before,
                              "after_min": after, "after_max": after})
            texts = np.empty(len(found["key"]), object)
            texts[:] = [pieces.text(i, length) for i in found.pop("at").tolist()]
            yield found | {"phrase": texts}

    same = lambda side: (F.min(f"{side}_min") == F.max(f"{side}_max")) & (F.min(f"{side}_min") != 0)
    schema = "key long, n long, before_min long, before_max long, after_min long, after_max long, phrase string"
    return (tallied(docs, schema, find).groupBy(F.col("key").alias("hash"))
            .agg(F.sum("n").alias("times"), F.min("phrase").alias("phrase"), (same("before") | same("after")).alias("same_neighbour"))
            .join(wanted, "hash", "left_semi"))


def cut_score(n: str, left: str, right: str) -> Column:
    """1000 times how much more often both parts stand together than by chance; exact, as products may pass 64 bits."""
    return F.expr(f"cast({n} as decimal(38,0)) * total * 1000 div (cast({left} as decimal(38,0)) * {right})")


def weakest_cuts(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` (with total, the words of their language) with ``cut``: score, k, l and r of the cut that scores
    least, among the cuts whose second part is in ``parts`` (hash, times)."""
    ends = phrases.select("hash", "n", "total", "words", F.posexplode("counts").alias("place", "l")).select(
        "hash", "n", "total", "l", (F.col("place") + 1).alias("k"),
        phrase_hash(F.expr("slice(words, place + 2, size(words))")).alias("end"))
    scored = ends.join(parts.select(F.col("hash").alias("end"), F.col("times").alias("r")), "end").select(
        "hash", F.struct(cut_score("n", "l", "r").alias("score"), "k", "l", "r").alias("cut"))
    return phrases.join(scored.groupBy("hash").agg(F.min("cut").alias("cut")), "hash")


def collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of every language of ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r the two parts at its weakest cut, n the words of the language. A phrase that only ever
    occurs inside one longer phrase of up to five words is left out in favour of that one.
    """
    prepare_text(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    words = staged(count_words(docs), "words")
    frequent = words.filter(F.col("n") >= MIN_COUNT)
    no_counts = F.array().cast("array<long>")
    single = frequent.select("seed", F.array("hash").alias("words"), no_counts.alias("counts"), "n", "hash")
    (pairs,) = grow(docs, single, HashFilter(frequent))
    parts = frequent.select("hash", F.col("n").alias("times"))

    totals = words.groupBy("seed").agg(F.sum("n").alias("total"))
    by_score = Window.partitionBy("seed").orderBy(F.col("cut.score").desc())
    reached = (weakest_cuts(pairs.join(totals, "seed"), parts).withColumn("rank", F.row_number().over(by_score))
               .filter(F.col("rank") <= SPARE * best).groupBy("seed").agg(F.min("cut.score").alias("score"), F.count(F.lit(1)).alias("pairs")))
    # branches whose bound lies from ``floor`` to below ``ceiling`` are expanded next
    state = staged(docs.select("seed", "lang").distinct().join(totals, "seed").join(reached, "seed", "left").select(
        "seed", "lang", "total", F.when(F.col("pairs") == SPARE * best, F.col("score")).otherwise(0).alias("floor"),
        F.lit(None).cast("long").alias("ceiling")), "languages")
    phrases, settled = pairs, []
    frequent_pairs = HashFilter(pairs)
    while not state.isEmpty():
        bound = F.expr("cast(total as decimal(38,0)) * 1000 div counts[0]")
        branches = pairs.join(state, "seed").filter((bound >= F.col("floor")) & (F.col("ceiling").isNull() | (bound < F.col("ceiling"))))
        (triples,) = grow(docs, branches.select(pairs.columns), frequent_pairs)
        phrases = reduce(DataFrame.unionByName, grow(docs, triples, frequent_pairs, MAX_WORDS - 3), phrases.unionByName(triples))
        # the last cut is known already, and no cut scores more than its first part allows
        hopeful = staged(weakest_cuts(phrases.join(state, "seed"), parts).filter(
            (F.col("cut.score") >= F.col("floor")) & (bound >= F.col("floor"))).drop("cut"), "hopeful")
        ends = hopeful.select(F.explode(F.expr("transform(sequence(1, size(words) - 1), k -> slice(words, k, size(words)))")).alias("end"))
        found = staged(look_up(docs, ends.select(phrase_hash(F.col("end")).alias("hash")).distinct()), "occurrences")
        whole = found.select("hash", "phrase", "same_neighbour")
        scored = (weakest_cuts(hopeful, parts.unionByName(found.select("hash", "times"))).join(whole, "hash")
                  .filter(~F.col("same_neighbour") | (F.size("words") == MAX_WORDS)).filter(F.col("cut.score") >= F.col("floor")))
        order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("n").desc(), "phrase")
        ranked = staged(scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
            "seed", "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"), "ranked")
        full = ranked.filter(F.col("rank") == best).select("seed")
        open_ = state.filter("floor > 0").join(full, "seed", "left_anti")
        settled.append(ranked.join(open_, "seed", "left_anti").drop("seed"))
        state = staged(open_.select("seed", "lang", "total", F.floor(F.col("floor") / WIDEN).alias("floor"), F.col("floor").alias("ceiling")), "languages")
        docs = docs.join(state.select("seed"), "seed", "left_semi")
    return reduce(DataFrame.unionByName, settled) if settled else docs.sparkSession.createDataFrame([], RESULT)


RESULT = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(prepare_text(spark).read.parquet(table_path(tables_dir, "documents")))
