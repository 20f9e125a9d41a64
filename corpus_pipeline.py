"""From raw documents to a training mix: the stages a corpus passes, in order.

Each stage takes (spark, docs, tables_dir), works on all documents the stage before it kept, and returns
the documents that go on. Its result is written as Parquet and read back as the next stage's input, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontaminate import without_benchmark
from quotelake.llm.language import with_language
from quotelake.llm.mixing import mixed_documents
from quotelake.llm.simhash import without_near_duplicates
from quotelake.llm.staging import prepare_text, staged
from quotelake.llm.substrings import without_repeated
from quotelake.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in a missing language.

    When no document has a language to learn from, missing languages stay null.
    """
    return with_language(docs.filter(F.col("text").rlike(r"\p{L}")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    return without_repeated(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix and how often each is read."""
    return mixed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the training mix."""
    docs = prepare_text(spark).read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
