"""Landed economic-series documents.

Each document is one JSON object mapping a series id to its metadata and observations.
Documents are parsed independently in the task that holds them; a document that is not
such an object is reported by path instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import SERIES_DOCUMENT, SERIES_OBSERVATION


def parse_documents(documents: DataFrame) -> DataFrame:
    """Documents with ``series``: the parsed map of series entries, null when unparseable."""
    return documents.select("doc_path", "fetched_at", F.from_json("body", SERIES_DOCUMENT).alias("series"))


def failed_documents(documents: DataFrame) -> DataFrame:
    """Paths of documents that are not a JSON object of series entries."""
    return parse_documents(documents).filter(F.col("series").isNull()).select("doc_path", "fetched_at")


def series_entries(documents: DataFrame) -> DataFrame:
    """One row per (document, series entry): the raw key with its metadata and observations."""
    parsed = parse_documents(documents).filter(F.col("series").isNotNull())
    return parsed.select(
        "doc_path", "fetched_at", F.explode("series").alias("series_key", "entry")
    ).select("doc_path", "fetched_at", "series_key", "entry.metadata", "entry.observations")


def scan_series_payloads(documents: DataFrame) -> DataFrame:
    """One row per observation element, in document order, with its fields as text.

    Keeps ``fetched_at`` for choosing between documents later.
    """
    entries = series_entries(documents)
    return entries.select(
        "doc_path", "fetched_at", "series_key",
        F.posexplode("observations").alias("position", "obs"),
    ).select(
        "doc_path",
        "series_key",
        F.col("position").cast("int").alias("position"),
        "obs.realtime_start",
        "obs.realtime_end",
        "obs.date",
        "obs.value",
        "fetched_at",
    )


def entries_as_received(documents: DataFrame) -> DataFrame:
    """One row per series entry with every metadata field, whatever its name, by name; nested values as JSON text."""
    schema = T.MapType(T.StringType(), T.StructType([
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType(), True)),
        T.StructField("observations", T.ArrayType(SERIES_OBSERVATION, True))]), True)
    entries = documents.select("doc_path", F.explode(F.from_json("body", schema)).alias("series_key", "entry"))
    return entries.select("doc_path", "series_key", "entry.metadata", "entry.observations")
