"""Quality rules whose cutoffs follow each language and source.

A fixed cutoff that suits encyclopedia prose throws away forum posts or code. Here each measure's
cutoff comes from how that measure is distributed in the document's own language and source:

1. Every text is measured once (words, symbols, repeated lines, repeated three-word windows).
2. Each (language, source) pair folds its measures into quantile sketches. Sketches merge, so a
   source with a third of all rows is summarised in every task before anything is shuffled. The
   quartiles of a pair are blended with those of its language, and these with those of everything,
   by a weight that grows smoothly with the number of documents: a few documents cannot vouch for
   themselves, and no group is judged by another's cutoffs only because it is small.
3. The sketches become one small row of cutoffs per pair, joined back to the documents. A
   document is rejected when a measure lies far outside the usual spread of its group.

Defined cases: a null or blank text has no words and fails the base rule; null languages and
sources form groups of their own; an empty table gives an empty result. Equal texts in one group
get equal verdicts, and columns of the input other than those named are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import LONG, text_function
from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.words import Words, covered, mix, sums_between
from quotelake.tables import table_path

SYMBOLS = b"#*$%&|<>"

MEASURES = {
    # share of a text, or mean word length: (how the measure is computed, least spread that counts)
    "symbol_share": ("n_symbols / word_chars", 0.02),
    "dup_line_share": ("n_dup_lines / n_lines", 0.10),
    "repeat_share": ("n_repeat_words / n_words", 0.15),
    "word_length": ("word_chars / n_words", 0.50),
}
SPREADS = 3.0
"""A cutoff lies this many spreads (75th minus 25th percentile, or the least spread) beyond the quartile."""
PRIOR_DOCUMENTS = 5
"""A group's own quartiles weigh as much as its number of documents, those of the wider group as much as this many."""
MIN_WORDS = 50


def _repeats(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Rank of each (text, hash) among its equals: flags every member of a group of two or more."""
    key = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    w = Words(texts)
    n_texts = len(texts)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    # lines end after \n and at the end of a text; a line counts when it holds a word
    cuts = np.union1d(np.flatnonzero(w.data == 0x0A) + 1, w.offsets)
    starts, ends = cuts[:-1], cuts[1:] - (w.data[cuts[1:] - 1] == 0x0A)
    has_word = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(w.offsets, starts, "right") - 1
    line_key = mix(w.bytes.of(starts, ends) ^ mix(line_text.astype(np.uint64) + np.uint64(1)))
    first_seen = np.zeros(len(line_key), bool)
    first_seen[np.unique(line_key, return_index=True)[1]] = True

    at = w.windows(3)
    ids = w.hashes()
    window = mix(ids[at]) + mix(ids[at + 1] * np.uint64(3)) + mix(ids[at + 2] * np.uint64(5)) if len(at) else ids[:0]
    repeated = covered(at[_repeats(w.text_of_word()[at], window)], 3, len(ids))
    return {
        "n_words": w.count,
        "word_chars": w.per_text(w.mask & ((w.data & 0xC0) != 0x80)),
        "n_symbols": w.per_text(symbol[w.data]),
        "n_lines": np.bincount(line_text, minlength=n_texts),
        "n_dup_lines": np.bincount(line_text[~first_seen], minlength=n_texts),
        "n_repeat_words": sums_between(repeated, w.first),
    }


measure_text = text_function(
    _measure, n_words=LONG, word_chars=LONG, n_symbols=LONG, n_lines=LONG, n_dup_lines=LONG, n_repeat_words=LONG)


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _blended_quartile(measure: str, q: float) -> Column:
    """Quantile ``q`` of a (lang, source) pair, drawn towards its language's, and that towards the one of all documents."""
    value = F.kll_sketch_get_quantile_double(f"by_{measure}", F.lit(q))
    for prefix in ("by_lang_", ""):
        own = F.kll_sketch_get_quantile_double(f"{prefix}{measure}", F.lit(q))
        value = value + (own - value) * F.col(f"{prefix}n") / (F.col(f"{prefix}n") + PRIOR_DOCUMENTS)
    return value


def cutoffs(measured: DataFrame) -> DataFrame:
    """Lower and upper cutoff of every measure, one row per (lang, source).

    ``measured`` holds lang, source and the columns of MEASURES; only documents that pass the base
    rule should be in it, so that junk does not widen the cutoffs.
    """
    sketches = staged(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        name = "_".join(["by", *keys])
        return sketches.groupBy(*[F.col(k).alias(f"{name}_{k}") for k in keys]).agg(
            F.sum("n").alias(f"{name}_n"), *[F.kll_merge_agg_double(m).alias(f"{name}_{m}") for m in MEASURES])

    table = (sketches.join(merged("lang"), F.col("lang").eqNullSafe(F.col("by_lang_lang")), "left")
             .join(merged().withColumnRenamed("by_n", "all_n"), F.lit(True), "left"))
    columns = []
    for measure, (_, least) in MEASURES.items():
        low, high = (_blended_quartile(measure, q) for q in (0.25, 0.75))
        reach = SPREADS * F.greatest(high - low, F.lit(least))
        columns.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{measure}_range"))
    return table.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *columns)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measure ``docs`` (doc_id, text, lang, source) and decide which to keep, one row per input row.

    ``kept`` is false for documents that fail the base rule and for those with a measure outside
    its group's cutoffs; ``outside`` names these measures.
    """
    prepare_text(docs.sparkSession)
    measured = staged(
        docs.select("doc_id", "lang", "source", measure_text("text").alias("m")).select("doc_id", "lang", "source", "m.*")
        .withColumns({name: F.try_divide(*[F.col(c) for c in how.split(" / ")]) for name, (how, _) in MEASURES.items()})
        .withColumn("base_failed", base_failed()), "quality-measures")
    limits = cutoffs(measured.filter(~F.col("base_failed")))
    outside = F.filter(F.array(*[
        F.when(~F.col(m).between(F.col(f"{m}_range.low"), F.col(f"{m}_range.high")), F.lit(m)) for m in MEASURES]),
        lambda x: x.isNotNull())
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                          & F.col("source").eqNullSafe(F.col("group_source")), "left")
            .withColumn("outside", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(outside))
            .withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "lang", "source", "outside"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the adaptive quality rules on every document."""
    return apply_quality_rules(prepare_text(spark).read.parquet(table_path(tables_dir, "documents")))
