"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A fingerprint has 64 bits; two documents are linked when at most two bits differ. To find the
links without comparing all pairs, a fingerprint is cut into two halves: of two differing bits, at
most one falls into one of the halves. For each half the anchors are the codewords of the perfect
Hamming code of length 31, whose covering radius is 1: every 31-bit word lies within one bit of
exactly one codeword, its home. Two halves that differ in one bit therefore share an anchor within
radius 1 + 1 = 2 of both, namely the home of either. A fingerprint is replicated to every anchor
within that distance (at most 16 for a half), and only fingerprints at a common anchor are compared,
on all 64 bits.

Of a linked pair only the fingerprint with the smaller home has to travel, so each one is sent to its
home and to the larger anchors in reach. Copies are folded first: anchors see each distinct
fingerprint once, however many documents have it, and as at most 2,080 other fingerprints lie within
two bits of one, links grow in proportion to distinct fingerprints even in a dense cluster.

Defined cases: texts without words (null, empty, blank) have fingerprint zero and link like any
other; repeated rows and ties share a fingerprint and so a component; a null doc_id never names a
component unless all its documents lack one; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import LONG, others_apart, text_function
from quotelake.llm.components import connected_components
from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.words import SPACED, Words
from quotelake.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def _bit_sums(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set among the hashes ``cuts[i]`` to ``cuts[i + 1]`` of text i.

    Eight bits, one from each byte, are counted at a time in the eight bytes of one integer, over
    runs of at most 255 hashes, so that no byte overflows.
    """
    runs = np.diff(cuts) // 255 + 1
    text = np.repeat(np.arange(len(runs)), runs)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = cuts[:-1][text] + 255 * nth
    filled = starts < cuts[1:][text]
    sums = np.zeros((len(cuts) - 1, 8, 8), np.int64)
    if filled.any():
        for bit in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts[filled])
            np.add.at(sums[:, :, bit], text[filled], lanes.astype("<u8").view(np.uint8).reshape(-1, 8))
    return sums.reshape(-1, 64)


def _fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
    w = Words(texts, SPACED, lower=True)
    # in the words joined by single spaces, a shingle is one slice
    joined, joined_start = w.joined()
    last = np.repeat(w.first[1:], w.count)
    at = np.arange(len(w.start))
    # a text with fewer words than a shingle is one shingle of all its words
    whole = (at == np.repeat(w.first[:-1], w.count)) & (np.repeat(w.count, w.count) < SHINGLE_WORDS)
    at = at[(at + SHINGLE_WORDS <= last) | whole]
    until = joined_start[np.minimum(at + SHINGLE_WORDS, last[at])] - 1
    view, digest = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], HASH_SEED) for a, b in zip(joined_start[at].tolist(), until.tolist())),
                         np.uint64, len(at))
    cuts = np.searchsorted(at, w.first)
    set_bits = 2 * _bit_sums(hashes, cuts) > np.diff(cuts)[:, None]
    return {"fingerprint": np.packbits(set_bits, axis=1, bitorder="little").reshape(-1).view("<i8")}


fingerprint_text = text_function(_fingerprints, fingerprint=LONG)


def _half_anchors(half: Column) -> tuple[Column, Column]:
    """Home codeword of the low 31 bits of ``half``, and the array of all codewords to send it to.

    Position p (1 to 31) of the code is bit p - 1. The syndrome, the exclusive-or of the set
    positions, names the one position to flip to reach the home; flipping two positions whose
    exclusive-or is the syndrome reaches the codewords at distance two.
    """
    word = half.bitwiseAND(F.lit(0x7FFFFFFF))
    syndrome = F.lit(0)
    for k in range(5):
        checked = sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)
        syndrome = syndrome + F.bit_count(word.bitwiseAND(F.lit(checked))).bitwiseAND(F.lit(1)) * (1 << k)
    flip = lambda p: F.when(p > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (p - 1).cast("int"))).otherwise(0)
    home = word.bitwiseXOR(flip(syndrome))
    firsts = F.filter(F.array(*map(F.lit, range(1, 32))), lambda p: p.bitwiseXOR(syndrome) > p)
    second = F.transform(firsts, lambda p: word.bitwiseXOR(flip(p)).bitwiseXOR(flip(p.bitwiseXOR(syndrome))))
    return home, F.concat(F.array(home), F.filter(second, lambda anchor: anchor > home))


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct values of ``fingerprint`` that differ in at most two bits."""
    sides = []
    for number, shift in enumerate((0, 32)):
        home, anchors = _half_anchors(F.shiftrightunsigned("fingerprint", shift))
        sides.append(fingerprints.select("fingerprint", F.lit(number).alias("half"), home.alias("home"), anchors.alias("anchors")))
    placed = staged(sides[0].union(sides[1]), "anchors")
    at_home = placed.select(F.col("fingerprint").alias("a"), "half", F.col("home").alias("anchor"))
    sent = placed.select(F.col("fingerprint").alias("b"), "half", F.explode("anchors").alias("anchor"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return (at_home.alias("x").join(sent.alias("y"), (F.col("x.half") == F.col("y.half")) & (F.col("x.anchor") == F.col("y.anchor")) & near)
            .select("a", "b"))


def _row_key() -> list[Column]:
    """128 bits that tell rows with another doc_id or text apart."""
    return [F.xxhash64("doc_id", "text").alias("key"), F.xxhash64(F.lit(1), "text", "doc_id").alias("check")]


def _with_root(fingerprints: DataFrame) -> DataFrame:
    """``fingerprints``, each listed once, with ``root``: a value that exactly those of its group share."""
    labels = connected_components(links(fingerprints.select("fingerprint")))
    return (fingerprints.join(labels, F.col("fingerprint") == F.col("node"), "left")
            .withColumn("root", F.coalesce("root", "fingerprint")).drop("node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """SimHash groups of ``docs`` (doc_id, text): one row per input row with its component.

    ``component_id`` is the smallest doc_id reachable over links of at most two bits.
    """
    prepare_text(docs.sparkSession)
    hashed = staged(docs.select("doc_id", fingerprint_text("text").fingerprint.alias("fingerprint")), "fingerprints")
    rooted = _with_root(staged(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@others_apart
def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each SimHash group: the one with the smallest doc_id, or any if all lack one.

    Documents are told apart by id and text, so different texts under one id, or without an id, are judged like any others.
    """
    prepare_text(docs.sparkSession)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *_row_key())).alias("first")
    per_print = docs.withColumn("fingerprint", fingerprint_text("text").fingerprint).groupBy("fingerprint").agg(first)
    kept = _with_root(staged(per_print, "distinct-fingerprints")).groupBy("root").agg(F.min("first").alias("first"))
    # the join deals equal rows to one task, where all but one of them go
    return (docs.select("*", *_row_key()).join(kept.select("first.key", "first.check"), ["key", "check"], "left_semi")
            .dropDuplicates(["key", "check"]).drop("key", "check"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(prepare_text(spark).read.parquet(table_path(tables_dir, "documents")))
