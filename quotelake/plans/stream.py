"""Stream jobs over landed broker messages, run to completion on a fresh output folder.

The landed ``price_messages`` table is read as a file stream with the declared envelope
schema, in place of a broker subscription; everything after the source is the production
stream job. Each function runs the job with ``availableNow`` (so the whole table is one
micro-batch and nothing is late) and returns what the sinks committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.digest import JSON_OPTIONS
from quotelake.schemas import ENVELOPE
from quotelake.session import new_work_dir, prepare
from quotelake.streaming import corrections, pipeline
from quotelake.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed messages as a stream (a table folder, or one file picked out by name)."""
    prepare(spark)
    path = table_path(tables_dir, "price_messages")
    if _is_directory(spark, path):
        return pipeline.read_envelope_files(spark, path, max_files_per_trigger=max_files_per_trigger)
    return pipeline.read_envelope_files(spark, tables_dir, file_glob="price_messages.parquet",
                                        max_files_per_trigger=max_files_per_trigger)


def run_stream_job(spark: SparkSession, tables_dir: str) -> pipeline.StreamLayout:
    """Run the stream job over all landed messages into a new folder; return its layout."""
    layout = pipeline.StreamLayout(new_work_dir(spark, "stream"))
    pipeline.run_available(message_stream(spark, tables_dir), layout)
    return layout


def file_envelope_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed envelope rows read as a stream and committed unchanged, repeats and nulls kept."""
    out = new_work_dir(spark, "envelopes")
    stream = message_stream(spark, tables_dir)
    writer = stream.writeStream.format("json").option("checkpointLocation", f"{out}/_checkpoint")
    for key, value in JSON_OPTIONS.items():
        writer = writer.option(key, value)
    pipeline.supervise([writer.trigger(availableNow=True).start(f"{out}/rows")], stop_together=False)
    return spark.read.schema(ENVELOPE).option("timestampFormat", JSON_OPTIONS["timestampFormat"]).json(f"{out}/rows")


def stream_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated valid bars committed by the accepted sink of the stream job."""
    return pipeline.read_accepted(spark, run_stream_job(spark, tables_dir))


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages committed by the quarantine sink of the stream job."""
    return pipeline.read_quarantine(spark, run_stream_job(spark, tables_dir))


def sink_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted Parquet folder read back from its committed files."""
    return stream_prices(spark, tables_dir)


def sink_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine JSON folder read back with the declared schema."""
    return stream_quarantine(spark, tables_dir)


def scan_stream_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both committed outputs of the stream job as one typed table."""
    return pipeline.stream_outputs(spark, run_stream_job(spark, tables_dir))


def kafka_envelope(spark: SparkSession, bootstrap_servers: str, topic: str = "prices") -> DataFrame:
    """Envelope stream subscribed from a broker topic (needs the Kafka connector)."""
    prepare(spark)
    return pipeline.kafka_envelope(spark, bootstrap_servers, topic)


def stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows committed on each side of one run of the stream job."""
    return scan_stream_outputs(spark, tables_dir).groupBy("side").agg(F.count(F.lit(1)).alias("row_count"))


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every correction of a bar in the landed messages, as committed by one run of the corrections job."""
    root = new_work_dir(spark, "corrections")
    corrections.run_corrections(message_stream(spark, tables_dir), root)
    return corrections.read_corrections(spark, root)
