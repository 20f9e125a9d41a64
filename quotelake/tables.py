"""Readers for the landed input tables.

Each table lives as ``<tables_dir>/<name>.parquet``. Reads select the declared columns in
declared order, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Feed:
    """The names of the tables a snapshot or publish job reads: a universe and its provider data."""

    exports: str = "export_lines"
    documents: str = "series_documents"
    symbols: str = "symbol_universe"
    series: str = "series_universe"


LANDED = Feed()
DESK = Feed("desk_exports", "desk_documents", "desk_symbols", "desk_series")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared column types."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
