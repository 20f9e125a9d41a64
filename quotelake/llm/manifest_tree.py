"""A Merkle manifest of a dataset: one digest for every row, subtree and for the whole, with inclusion proofs.

Rows are the leaves. The rows of one language form a tree, in the order of their ids, and the roots of
these trees are the leaves of one last tree, in the order of the languages. Two neighbours become the
SHA-256 of both digests; a last node without a neighbour becomes the SHA-256 of its own.

Trees are built in aligned blocks of 1,024 leaves. A block's root is a leaf one level up, where blocks
are formed again, so a table of any size needs a handful of levels, and no task ever holds more than one
block, also if one language has most rows. All levels are stored once and never change.

A row that was changed gives a new version of the tree. The version shares every node outside the path
from its leaf to the root with the stored tree; only the nodes on that path are computed anew, from the
changed digest and the stored siblings, first inside its block and then through the levels above. Versions are
rows of a table and independent of each other, so they spread over all tasks like the rows they belong to.

Defined cases: null fields, languages and ids count as values of their own, and nulls come first; rows with
equal ids are ordered by their digests, and equal rows are separate leaves; a tree of one leaf is that leaf;
an empty table has no trees and gives an empty result. Other columns of the table are not looked at.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.staging import prepare_text, staged

BLOCK_LEVELS = 10
"""Levels of a tree that one block covers."""
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree int, place long, size long, digest string"
"""A node of one level: its tree, its place among the ``size`` nodes of that level, and its digest."""


def row_digest(**changed: Column) -> Column:
    """Digest of a document row: each field as its length in bytes, a colon and its text; null as ``-``.

    A keyword replaces the field of that name.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent_digest(left: str, right: str = "") -> str:
    return hashlib.sha256((left + right).encode()).hexdigest()


def _block_nodes(block: pa.Table, block_levels: int) -> list[list[str]]:
    """All nodes of a block, lowest level first: up to the tree's root, or to the block's if the tree goes on."""
    levels = min(block_levels, (block["size"][0].as_py() - 1).bit_length())
    nodes = [block["digest"].to_pylist()]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([parent_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return nodes


class Forest:
    """The stored levels of the trees of ``leaves`` (columns of NODE, others allowed).

    Each level holds the block roots of the one below; on the last, every tree has a single node.
    """

    def __init__(self, leaves: DataFrame, block_levels: int):
        self.block_levels = block_levels
        self.levels = [leaves]
        while (self.levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
            below = self.levels[-1].select("tree", "place", "size", "digest")
            self.levels.append(staged(below.groupBy("tree", self._block()).applyInArrow(self._block_root(), NODE), "tree-level"))

    def _block(self) -> Column:
        return F.shiftright("place", self.block_levels).alias("block")

    def _block_root(self):
        block_levels = self.block_levels

        def root(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("place")
            tree, place, size = (nodes[c][0].as_py() for c in ("tree", "place", "size"))
            digest = _block_nodes(nodes, block_levels)[-1][0]
            return pa.table({"tree": pa.array([tree], pa.int32()), "place": [place >> block_levels],
                             "size": [((size - 1) >> block_levels) + 1], "digest": [digest]})
        return root

    def _block_proofs(self):
        block_levels = self.block_levels

        def proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("place")
            known = _block_nodes(nodes, block_levels)[:-1]
            upper = above["siblings"][0].as_py()
            siblings = [[level[(i >> n) ^ 1] for n, level in enumerate(known) if (i >> n) ^ 1 < len(level)] + upper
                        for i in range(len(nodes))]
            return nodes.append_column("siblings", pa.array(siblings, pa.list_(pa.string())))
        return proofs

    def with_siblings(self, tops: DataFrame) -> DataFrame:
        """The leaves with all siblings on their way to the top, given those of every tree's root (tree, siblings)."""
        known = self.levels[-1].join(tops, "tree")
        for level in reversed(self.levels[:-1]):
            schema = T.StructType([*level.schema.fields, T.StructField("siblings", T.ArrayType(T.StringType()))])
            known = (level.groupBy("tree", self._block())
                     .cogroup(known.select("tree", "place", "siblings").groupBy("tree", "place")).applyInArrow(self._block_proofs(), schema))
        return known


def path_root(digest: str, siblings: list[str], steps: list[tuple[int, int]]) -> str:
    """The root that follows from a leaf's digest and its siblings.

    ``steps`` has the leaf's place and the number of leaves, for its own tree and for the tree above.
    """
    at = 0
    for place, size in steps:
        while size > 1:
            if place ^ 1 < size:
                other, at = siblings[at], at + 1
                digest = parent_digest(other, digest) if place & 1 else parent_digest(digest, other)
            else:
                digest = parent_digest(digest)
            place, size = place >> 1, (size + 1) >> 1
    return digest


def _version_root(trees: int):
    def fold(digests: pa.Array, siblings: pa.Array, places: pa.Array, sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (digests, siblings, places, sizes, numbers)))
        return pa.array([path_root(digest, others, [(place, size), (tree, trees)]) for digest, others, place, size, tree in rows], pa.string())
    return F.arrow_udf(fold, "string")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (lang, doc_id, digest and others) with tree (the language's number), place and size, all from 0 in order.

    The order comes from a range partitioning, whose partitions are counted one by one; only the counts,
    one for each partition and language, are summed up over the whole table.
    """
    order = ["lang", "doc_id", "digest", "copy"]
    # rows that are equal in all fields still spread over partitions
    told_apart = staged(rows.withColumn("copy", F.monotonically_increasing_id()), "leaves")
    placed = staged(told_apart.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves").withColumn("part", F.shiftright("row", 33))
    counts = placed.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("lang").orderBy("part")
    counts = staged(counts.withColumns({"before": F.sum("n").over(within) - F.col("n"), "size": F.sum("n").over(Window.partitionBy("lang"))}),
                    "leaf-counts")
    trees = counts.groupBy("lang").agg(F.first("size").alias("size")).select(
        F.col("lang").alias("of_lang"), (F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1).alias("tree"))
    counts = counts.join(trees, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("part").alias("of_part"), "first", "before", "size", "tree")
    return (placed.join(counts, (F.col("part") == F.col("of_part")) & F.col("lang").eqNullSafe(F.col("of_lang")))
            .withColumn("place", F.col("before") + F.col("row") - F.col("first"))
            .drop("copy", "row", "part", "of_part", "of_lang", "first", "before"))


def manifest_versions(docs: DataFrame, found: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs`` (the columns of FIELDS) and the version of it that every row gives as it was found.

    ``found`` is the digest of the row as found, by default its recorded one (see ``row_digest``). Returns doc_id,
    leaf, siblings (the row's inclusion proof), subroot (root of its language), root, and found_root: the root of
    the version with this one leaf as found. A row was changed if found_root differs from root.
    """
    prepare_text(docs.sparkSession)
    leaf = row_digest()
    rows = docs.select(F.col("lang").cast("string").alias("lang"), "doc_id", leaf.alias("digest"),
                       (leaf if found is None else found).alias("found"))
    leaves = staged(numbered(rows).drop("lang"), "numbered-leaves")
    forest = Forest(leaves, block_levels)
    subroots = forest.levels[-1].select("tree", "digest")
    trees = subroots.count()
    last = Forest(subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"),
                                  F.lit(trees).cast("long").alias("size"), "digest"), block_levels)
    nothing_above = last.levels[-1].select("tree", F.array().cast("array<string>").alias("siblings")).distinct()
    tops = last.with_siblings(nothing_above).select(F.col("place").cast("int").alias("tree"), "siblings")
    top = last.levels[-1].first()
    return forest.with_siblings(tops).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "siblings", "subroot", F.lit(top and top["digest"]).cast("string").alias("root"),
        _version_root(trees)("found", "siblings", "place", "size", "tree").alias("found_root"))
