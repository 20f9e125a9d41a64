"""Session settings for text jobs, and tables written once and read several times.

A staged table is a Parquet folder under the session's checkpoint directory. Unlike a cache it
survives the loss of an executor, and unlike a recomputed plan it costs its Python work once.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import new_work_dir, prepare

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])

TEXT_SETTINGS = {
    # long documents: few rows per Arrow batch keep a Python worker's memory bounded
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    # the best few thousand rows of a group are picked in every task before they meet
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def prepare_text(spark: SparkSession) -> SparkSession:
    """Apply the settings that jobs over long texts depend on.

    Python workers also get the folder this package was imported from on their path, so that a
    session started elsewhere can run its column functions without installing anything.
    """
    prepare(spark)
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, PACKAGE_ROOT]))
    for key, value in TEXT_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint directory and return the stored table."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
