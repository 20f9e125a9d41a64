"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to three times. A document
leaves its queue at a virtual time: the words its source has sent up to the middle of it, divided by
the source's target. Taking documents in order of virtual time serves all sources in proportion
to their targets at every moment, to half a document; the mix ends with the last document of which at least
half fits in the total budget.

No queue is sorted in one task. The shuffle order is cut into ranges of a few thousand documents per
source; running totals are taken within a range and over the short table of range totals. The global
order is handled alike: words are summed per slice of virtual time, and only the slice in which the
budget runs out is sorted document by document.

Everything runs as DataFrame expressions. Defined cases: a null text has size 0 and is never taken;
null sources form one source, last in order; rows with equal or missing ids are separate documents;
an empty table gives an empty mix. Equal inputs give equal mixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import others_apart
from quotelake.llm.staging import prepare_text, staged
from quotelake.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
RANGE_DOCS = 5000
"""Documents per range of the shuffled order, on average."""


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size, docs, place, target).

    Weights repeat over the sources in code-point order. All sources together get the total size;
    none gets more than MAX_REPEATS times its own. A source is capped if filling all others up to
    the level at which it overflows still stays within the total.
    """
    per_source = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")),
                        "source-sizes")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    return (
        per_source.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", weight).withColumn("cap", MAX_REPEATS * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("filled", F.sum("cap").over(by_level)
                    + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(by_level)))
        .withColumn("capped", F.col("filled") <= F.col("total"))
        .withColumn("rest", F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0)).over(everything))
        .withColumn("open", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("capped"), F.col("cap").cast("double"))
                    .otherwise(F.col("rest") * F.col("weight") / F.col("open")))
        .select("source", "source_size", "docs", "place", "target"))


def _leaves(turn: Column | int) -> Column:
    """Virtual time, source and place in the queue at which a document leaves for the n-th time."""
    sent = F.col("sent") + turn * F.col("source_size")
    return F.struct(((sent - F.col("size") / 2) / F.col("target")).alias("time"), F.col("place").alias("place"), sent.alias("sent"))


def row_hash() -> Column:
    """Place of a document in the shuffled order."""
    return F.xxhash64("doc_id", "text")


@others_apart
def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents that are in the mix, with a column ``copies``: how often each is to be read."""
    copies = mix_sources(docs).filter("copies > 0").groupBy("row_hash").agg(F.max("copies").alias("copies"))
    return docs.join(copies, row_hash() == F.col("row_hash")).drop("row_hash")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Documents of ``docs`` (doc_id, text, source) with the words the mix takes from each.

    Returns doc_id, source, size, source_size, target (of the source), taken (repeats counted), copies (how
    often the document is in the mix) and row_hash, the ``row_hash()`` of doc_id and text.
    """
    prepare_text(docs.sparkSession)
    sizes = staged(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        row_hash().alias("shuffled")), "sizes")
    targets = staged(source_targets(sizes), "targets")
    t = targets.withColumnRenamed("source", "of_source")
    share = F.col("shuffled") / F.lit(2.0 ** 64) + 0.5
    queued = sizes.join(t, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").withColumn(
        "range", F.floor(share * F.ceil(F.col("docs") / RANGE_DOCS)))
    before = (queued.groupBy("place", "range").agg(F.sum("size").alias("range_size"))
              .select("place", "range", (F.sum("range_size").over(Window.partitionBy("place").orderBy("range"))
                                         - F.col("range_size")).alias("range_start")))
    within = Window.partitionBy("place", "range").orderBy("shuffled", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    queued = staged(queued.withColumn("sent", F.sum("size").over(within)).join(before, ["place", "range"])
                    .withColumn("sent", F.col("sent") + F.col("range_start")), "queues")

    total = targets.agg(F.sum("source_size").alias("words"), F.sum("docs").alias("docs")).first()
    budget, slices = total["words"] or 0, max(1, (total["docs"] or 0) // RANGE_DOCS)
    departures = (queued.filter("size > 0")
                  .select("size", F.explode(F.array(*[_leaves(n) for n in range(MAX_REPEATS)])).alias("leaves"))
                  .withColumn("slice", F.floor(F.col("leaves.time") * slices)))
    sums = (departures.groupBy("slice").agg(F.sum("size").alias("words"))
            .withColumn("until", F.sum("words").over(Window.orderBy("slice"))))
    cut = sums.filter(F.col("until") > budget).orderBy("slice").first()
    if cut is None:
        taken = F.lit(MAX_REPEATS)
    else:
        order = Window.orderBy("leaves").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = (departures.filter(F.col("slice") == cut["slice"])
                .withColumn("until", F.sum("size").over(order) + (cut["until"] - cut["words"]))
                .filter(F.col("until") - F.col("size") / 2 <= budget).agg(F.max("leaves").alias("leaves")).first()["leaves"])
        end = (F.struct(F.lit(last["time"]), F.lit(last["place"]), F.lit(last["sent"]).cast("long")) if last
               else F.struct(F.lit(cut["slice"] / slices), F.lit(0), F.lit(0).cast("long")))
        taken = sum((F.when(_leaves(n) <= end, 1).otherwise(0) for n in range(MAX_REPEATS)), F.lit(0))
    return (queued.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies",
                    F.col("shuffled").alias("row_hash")))


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: what each contributes, next to its source's size and target."""
    docs = prepare_text(spark).read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(docs).drop("source", "copies", "row_hash")
