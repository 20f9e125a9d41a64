"""Document quality by a factorisation machine.

A linear model over words cannot express that two features matter together (a list layout *and* long
words). A factorisation machine gives every feature a short vector besides its weight; the interaction
of two features is the product of their vectors. All pairwise interactions of a document sum up to

    (|sum of vectors|^2 - sum of |vector|^2) / 2,

so scoring takes one pass over the words, not one over their pairs. Features are hashed words, statistics
of the text's structure, and metadata columns given with the text.

The model learns from a bounded sample of labelled documents (``SAMPLE_DOCS``, chosen by hash of the
doc_id); every document is scored over its whole text. Defined cases: null and empty texts are scored from
their structure alone; missing metadata counts as zero; without any label, or with only one
class, the score is the share of positive labels, or 0.5. Equal rows get equal scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.language import held_out
from quotelake.llm.staging import prepare_text
from quotelake.llm.words import LOWER, Rolling, Words, blocks, mix
from quotelake.tables import table_path

SLOT_BITS = 15
RANK = 4
SAMPLE_DOCS = 6000
PASSES = 12

CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", b"{}[]()=_/\\\"'@")
STRUCTURE = len(CLASSES) + 4


def _structure(w: Words, metadata: np.ndarray) -> np.ndarray:
    """Structure statistics per text, each of the order of one."""
    chars = np.maximum(1, np.diff(w.offsets))
    columns = []
    for members in CLASSES:
        flag = np.zeros(256, bool)
        flag[list(members)] = True
        columns.append(np.sqrt(w.per_text(flag[w.data]) / chars))
    words = np.maximum(1, w.count)
    columns.append(w.per_text(w.mask) / words / 10)
    columns.append(np.log1p(w.count) / 10)
    key = np.unique(mix(w.hashes() ^ mix(w.text_of_word().astype(np.uint64))), return_index=True)[1]
    columns.append(np.bincount(w.text_of_word()[key], minlength=len(w.count)) / words)
    columns.append(np.log1p(np.maximum(0, metadata)) / 10)
    return np.stack(columns, 1)


def _slots(w: Words) -> np.ndarray:
    """Hashed slot of every word, in lower case."""
    lower = Rolling(mix(LOWER[w.data].astype(np.uint64) + np.uint64(1)))
    return (lower.of(w.start, w.end) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


FEATURES = pa.schema([("slots", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32())), ("structure", pa.list_(pa.float32()))])


def _features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = []
    for a, b in blocks(texts):
        w = Words(texts[a:b])
        slots = _slots(w)
        structure = _structure(w, np.asarray(metadata[a:b].fill_null(0), float))
        for i, (low, high) in enumerate(zip(w.first, w.first[1:])):
            kinds, counts = np.unique(slots[low:high], return_counts=True)
            rows.append({"slots": kinds.astype(np.int32), "shares": (counts / max(1, high - low)).astype(np.float32),
                         "structure": structure[i].astype(np.float32)})
    return pa.array(rows, pa.struct(list(FEATURES)))


_features.__annotations__ = {"texts": pa.Array, "metadata": pa.Array, "return": pa.Array}
text_features = F.arrow_udf(_features, from_arrow_schema(FEATURES)).asNondeterministic()


class FactorisationMachine:
    """Weight and vector of every feature: one row (weight, vector) per word slot and statistic."""

    def __init__(self, bias: float):
        rng = np.random.default_rng(7)
        self.bias = bias
        self.words = np.zeros((1 << SLOT_BITS, 1 + RANK))
        self.words[:, 1:] = rng.normal(0, 0.05, (1 << SLOT_BITS, RANK))
        self.structure = np.zeros((STRUCTURE, 1 + RANK))
        self.structure[:, 1:] = rng.normal(0, 0.05, (STRUCTURE, RANK))

    def margin(self, word_sums: np.ndarray, word_squares: np.ndarray, structure: np.ndarray) -> np.ndarray:
        """Scores from the summed word rows and summed squared vectors of each text."""
        sums = word_sums + structure @ self.structure
        squares = word_squares + (structure ** 2) @ (self.structure[:, 1:] ** 2).sum(1)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2

    def fit(self, slots: list[np.ndarray], shares: list[np.ndarray], structure: np.ndarray, labels: np.ndarray) -> None:
        """Logistic loss, one adaptive gradient step per document and pass."""
        rng = np.random.default_rng(11)
        word_scale, structure_scale, bias_scale = np.full(self.words.shape, 1e-3), np.full(self.structure.shape, 1e-3), 1e-3
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        for _ in range(PASSES):
            for i in rng.permutation(len(labels)):
                at, share, x = slots[i], shares[i][:, None], structure[i][:, None]
                own, stats = self.words[at], self.structure
                sums = (own * share).sum(0) + (stats * x).sum(0)
                squares = (own[:, 1:] ** 2 * share ** 2).sum() + (stats[:, 1:] ** 2 * x ** 2).sum()
                margin = self.bias + sums[0] + ((sums[1:] ** 2).sum() - squares) / 2
                error = weight[i] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i])
                pull = np.concatenate([[1.0], sums[1:]])
                for table, rows, values, scale in ((self.words, at, share, word_scale), (self.structure, slice(None), x, structure_scale)):
                    old = table[rows]
                    slope = error * values * (pull - np.concatenate([np.zeros((len(old), 1)), old[:, 1:] * values], 1)) + 1e-6 * old
                    scale[rows] += slope ** 2
                    table[rows] = old - 0.05 * slope / np.sqrt(scale[rows])
                bias_scale += error ** 2
                self.bias -= 0.05 * error / np.sqrt(bias_scale)


def quality_scorer(labelled: DataFrame):
    """Learn from ``labelled`` (doc_id, text, n_chars, quality) and return a column function of text and
    n_chars: the chance that the document is good."""
    prepare_text(labelled.sparkSession)
    sample = (labelled.filter("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
              .select(F.col("quality").cast("double").alias("quality"), text_features("text", "n_chars").alias("f"))
              .select("quality", "f.*").toArrow())
    labels = np.asarray(sample["quality"], float)
    share = float(labels.mean()) if len(labels) else 0.5
    trained = len(labels) > 0 and 0 < share < 1
    model = FactorisationMachine(0.0)
    if trained:
        arrays = [[x.values.to_numpy() for x in sample[name]] for name in FEATURES.names]
        model.fit(arrays[0], [x.astype(float) for x in arrays[1]], np.stack(arrays[2]).astype(float), labels)
    rows = np.concatenate([model.words, (model.words[:, 1:] ** 2).sum(1)[:, None]], 1).astype(np.float32)

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for a, b in blocks(texts):
            w = Words(texts[a:b])
            structure = _structure(w, np.asarray(metadata[a:b].fill_null(0), float))
            text, slots = w.text_of_word(), _slots(w)
            kinds, counts = np.unique(text << SLOT_BITS | slots, return_counts=True)
            text = kinds >> SLOT_BITS
            part = counts / np.maximum(1, w.count)[text]
            own = rows[kinds & (1 << SLOT_BITS) - 1]
            sums = np.stack([np.bincount(text, own[:, k] * part, len(w.count)) for k in range(1 + RANK)], 1)
            squares = np.bincount(text, own[:, -1] * part ** 2, len(w.count))
            parts.append(1 / (1 + np.exp(-np.clip(model.margin(sums, squares, structure), -30, 30))) if trained
                         else np.full(b - a, share))
        return pa.array(np.concatenate(parts))

    score.__annotations__ = {"texts": pa.Array, "metadata": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double").asNondeterministic()


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is never learned from."""
    prepare_text(spark)
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    chosen = (labels.filter((held_out(3) != 1) & F.col("quality").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).select("doc_id", "quality"))
    score = quality_scorer(docs.select("doc_id", "text", "n_chars").join(chosen, "doc_id"))
    return (docs.select("doc_id", (held_out(3) == 1).alias("held_out"), score("text", F.col("n_chars").cast("long")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
