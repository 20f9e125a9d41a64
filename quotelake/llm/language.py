"""Language identification in two steps: language family first, then languages within it.

Families differ in most of their letter sequences, so one linear model per family separates them with
ease. Languages of one family share many sequences; there, a linear support vector machine for every
pair of languages weighs just what tells these two apart, and the pairwise votes decide.

Features are frequencies of three-byte sequences over the lower-cased words of the whole text. All
models are linear in these frequencies, so scoring adds up one table row per letter and never builds
a feature vector. The models learn from a bounded sample, ``SAMPLE_PER_LANGUAGE`` documents of each
language; every document is then scored.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as is every text when
no labelled document exists; documents without a language are not learned from; equal texts get equal
predictions; with one learned language every other text gets it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import DOUBLE, TEXT, others_apart, text_function
from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.words import ALPHANUMERIC, Words
from quotelake.tables import table_path

FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
"""Language codes by family; a code that is not listed is a family of its own."""

SLOT_BITS = 13
PARTS = 16
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes.split()), language)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all three-byte sequences of words and spaces, and where each text's begin."""
    w = Words(texts, ALPHANUMERIC, lower=True)
    joined, start = w.joined()
    code = joined.astype(np.uint32)
    code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) if len(code) > 2 else code[:0]
    slots = (code * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
    return slots, np.minimum(start[w.first], len(slots))


def _frequencies(texts: pa.Array) -> dict[str, object]:
    slots, cuts = _trigrams(texts)
    counts = [np.unique(slots[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
    return {"slots": [c[0].astype(np.int32) for c in counts], "shares": [(c[1] / max(1, c[1].sum())).astype(np.float32) for c in counts]}


trigram_frequencies = text_function(_frequencies, slots=pa.list_(pa.int32()), shares=pa.list_(pa.float32()))


def train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear SVM (squared hinge, accelerated gradient) for labels -1 and 1."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    bound = 2 * float((share * (x * x).sum(1)).sum()) + penalty
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (share * slack * y)) / bound
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


class LanguageModel:
    """Weight columns of all classifiers, and how they combine into one language."""

    def __init__(self, languages: list[str], x: np.ndarray, labels: np.ndarray):
        self.languages = sorted(languages)
        self.families = sorted({family_of(language) for language in self.languages})
        self.members = [[i for i, l in enumerate(self.languages) if family_of(l) == f] for f in self.families]
        self.pairs = [pair for members in self.members for pair in combinations(members, 2)]
        # frequencies are tiny and uneven: bring every slot to a comparable scale, then fold the scale into the weights
        scale = 1 / (np.sqrt((x * x).mean(0)) + 1e-4) / np.sqrt(x.shape[1]) * 4 if len(x) else np.ones(x.shape[1])
        x = x * scale.astype(np.float32)
        which = np.array([self.languages.index(label) for label in labels], int)
        family = np.array([self.families.index(family_of(label)) for label in labels], int)
        columns = [train_svm(x, np.where(family == f, 1, -1).astype(np.float32)) if len(self.families) > 1
                   else np.zeros(x.shape[1]) for f in range(len(self.families))]
        for a, b in self.pairs:
            rows = (which == a) | (which == b)
            columns.append(train_svm(x[rows], np.where(which[rows] == a, 1, -1).astype(np.float32)))
        self.weights = (np.stack(columns, 1) * scale[:, None]).astype(np.float32) if columns else np.zeros((x.shape[1], 0))

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language number and confidence of each row of classifier outputs."""
        n, k = len(margins), len(self.families)
        family = margins[:, :k].argmax(1)
        votes = np.zeros((n, len(self.languages)))
        doubt = np.full((n, len(self.languages)), np.inf)
        for column, (a, b) in enumerate(self.pairs, k):
            m = margins[:, column]
            for language, own in ((a, m), (b, -m)):
                votes[:, language] += (own > 0) + 1e-3 * np.tanh(own)
                doubt[:, language] = np.minimum(doubt[:, language], own)
        allowed = np.zeros((k, len(self.languages)), bool)
        for f, members in enumerate(self.members):
            allowed[f, members] = True
        best = np.where(allowed[family], votes, -np.inf).argmax(1)
        margin = np.minimum(doubt[np.arange(n), best], margins[np.arange(n), family] if k > 1 else np.inf)
        return best, 1 / (1 + np.exp(-2 * np.clip(margin, -20, 20)))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False))


def language_predictor(docs: DataFrame):
    """Learn from ``docs`` (doc_id, text, lang) and return a column function of a text: a struct of
    lang and score."""
    prepare_text(docs.sparkSession)
    # The choice moves ids only, first among parts of a language, so that no task ranks all of it. It is stored, and
    # being small joins by broadcast: the texts of the chosen documents are read in place.
    chosen = docs.filter("lang is not null and doc_id is not null").select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("nth", nth).filter(F.col("nth") <= SAMPLE_PER_LANGUAGE).drop("nth")
    chosen = staged(chosen.select("doc_id").distinct(), "training-ids")
    sample = (docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text").join(chosen, "doc_id", "left_semi")
              .select("lang", trigram_frequencies("text").alias("f")).filter("size(f.slots) > 0").select("lang", "f.*").toArrow())
    x = np.zeros((len(sample), 1 << SLOT_BITS), np.float32)
    for row, slots, shares in zip(x, sample["slots"], sample["shares"]):
        row[slots.values.to_numpy()] = shares.values.to_numpy()
    labels = np.array(sample["lang"].to_pylist(), object)
    order = np.lexsort((x @ np.arange(x.shape[1], dtype=np.float32), labels.astype(str))) if len(labels) else np.zeros(0, int)
    model = LanguageModel(sorted(set(labels)), x[order], labels[order])

    def predict(texts: pa.Array) -> dict[str, object]:
        known = _has_letter(texts) if model.languages else np.zeros(len(texts), bool)
        slots, cuts = _trigrams(texts)
        margins = np.zeros((len(texts), model.weights.shape[1]))
        filled = cuts[1:] > cuts[:-1]
        if filled.any():
            for column in range(margins.shape[1]):
                margins[filled, column] = np.add.reduceat(model.weights[:, column][slots], cuts[:-1][filled], dtype=np.float64)
            margins /= np.maximum(1, np.diff(cuts))[:, None]
        if not known.any():
            return {"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        best, score = model.predict(margins)
        names = np.array(model.languages, object)[best]
        return {"lang": np.where(known, names, UNDETERMINED), "score": np.where(known, score, 0.0)}

    return text_function(predict, lang=TEXT, score=DOUBLE)


@others_apart
def with_language(docs: DataFrame) -> DataFrame:
    """``docs`` with missing languages predicted by what the others teach; they stay null if none teaches any."""
    predicted = docs.withColumn("predicted", language_predictor(docs)("text"))
    return predicted.withColumn("lang", F.coalesce("lang", F.nullif("predicted.lang", F.lit(UNDETERMINED)))).drop("predicted")


def held_out(share: int) -> Column:
    """Checksum of the doc_id modulo ``share``, by which documents are kept out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % share


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = prepare_text(spark).read.parquet(table_path(tables_dir, "documents"))
    predict = language_predictor(docs.filter(held_out(5) != 0))
    return docs.select("doc_id", (held_out(5) == 0).alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
