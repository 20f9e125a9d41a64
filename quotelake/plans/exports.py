"""Batch jobs over landed provider exports (``export_lines``).

Parameters default to the values used for a daily run: the latest download date
(2026-06-30), a 365-day lookback, three latest bars, and a fixed ingestion instant so that
repeated runs produce identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators import prices as ops
from quotelake.operators.scope import configured_ids
from quotelake.session import prepare
from quotelake.sinks.publish import encode_messages as encode
from quotelake.sinks.publish import message_value, send_messages
from quotelake.sources.exports import newest_files, restrict_files, scan_price_exports as scan, standardize_headers
from quotelake.tables import LANDED, Feed, read_table

DEFAULT_AS_OF = "2026-06-30"
DEFAULT_INGESTED_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, tables_dir: str, interval: str | None = None,
           as_of: str | None = None, feed: Feed = LANDED) -> DataFrame:
    lines = read_table(prepare(spark), tables_dir, feed.exports)
    return restrict_files(lines, interval, as_of)


def normalized_bars(spark: SparkSession, tables_dir: str, ingested_at: dt.datetime = DEFAULT_INGESTED_AT,
                    interval: str | None = None, as_of: str | None = None) -> DataFrame:
    """Normalized bars with ``path_symbol`` and ``as_of`` kept for later steps."""
    return ops.normalize_prices(scan(_lines(spark, tables_dir, interval, as_of)), ingested_at)


def scan_price_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export data line with its cells matched to the file's own header."""
    return scan(_lines(spark, tables_dir))


def standardize_price_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per export file: normalized header, time column and optional columns."""
    return standardize_headers(_lines(spark, tables_dir))


def normalize_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider times as UTC instants; exchange-local when no zone is given."""
    return ops.normalize_event_time(scan(_lines(spark, tables_dir)))


def normalize_prices(spark: SparkSession, tables_dir: str,
                     ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Export rows typed as price bars with ids."""
    return normalized_bars(spark, tables_dir, ingested_at).select(*ops.PRICE_COLUMNS)


def price_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stable id of every normalized export row."""
    return normalized_bars(spark, tables_dir).select("file_path", "line_no", "event_id")


def price_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price-bar rule each export row breaks."""
    return ops.price_contract(normalized_bars(spark, tables_dir)).select("file_path", "line_no", "violations")


def trailing_price_window(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Daily bars of one download date within the trailing 365 New York days."""
    bars = normalized_bars(spark, tables_dir, ingested_at, ops.DAILY, as_of)
    return ops.trailing_price_window(bars, as_of).select(*ops.PRICE_COLUMNS)


LATEST_COLUMNS = ["symbol", "rank", "file_path", "line_no", "event_time", "open", "high", "low",
                  "close", "adjusted_close", "volume", "event_id"]


def latest_bars(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The last n five-minute bars per symbol from its newest intraday export."""
    return _latest_with_bar(spark, tables_dir, n, DEFAULT_INGESTED_AT).select(*LATEST_COLUMNS)


def union_sources(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All daily provider rows of one download date in one shape, as received."""
    return ops.union_sources(scan(_lines(spark, tables_dir, ops.DAILY, as_of)))


def retime_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, repeat: int = 1,
                   base: dt.datetime | None = None) -> DataFrame:
    """Stored daily bars replayed as a fresh five-minute series from ``base`` (default: now)."""
    if base is None:
        base = dt.datetime.now(dt.timezone.utc).replace(second=0, microsecond=0)
    window = trailing_price_window(spark, tables_dir, as_of)
    return ops.retime_history(window, repeat, base)


def profile_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and missing values per interval and column of the normalized bars."""
    return ops.profile_prices(normalized_bars(spark, tables_dir).select(*ops.PRICE_COLUMNS))


def export_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars whose values changed between download dates."""
    bars = normalized_bars(spark, tables_dir, interval=ops.DAILY)
    return ops.export_restatements(bars).select(
        "event_id", "symbol", "event_time", "downloads", "versions", "min_adjusted_close",
        "max_adjusted_close",
    )


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download dates, intervals and symbols present in the landed exports."""
    return scan(_lines(spark, tables_dir)).select("interval", "as_of", "path_symbol").distinct().orderBy(
        F.col("interval"), F.col("as_of"), F.col("path_symbol")
    )


class PublishBlocked(RuntimeError):
    """The publish gate failed; no message was produced."""


def _latest_with_bar(spark: SparkSession, tables_dir: str, n: int, ingested_at: dt.datetime, feed: Feed = LANDED) -> DataFrame:
    """The latest bars of every symbol's newest intraday file; a newest file without bars gives none."""
    lines = _lines(spark, tables_dir, ops.INTRADAY, feed=feed)
    bars = ops.normalize_prices(scan(newest_files(lines)), ingested_at)
    return ops.latest_bars(bars, n)


def newest_intraday_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identified bar of each symbol's newest intraday file; of repeated ones the last line."""
    lines = newest_files(_lines(spark, tables_dir, ops.INTRADAY))
    bars = ops.normalize_prices(scan(lines), DEFAULT_INGESTED_AT).filter(F.col("event_id").isNotNull())
    last = Window.partitionBy("event_id").orderBy(F.col("line_no").desc())
    return bars.withColumn("_rank", F.row_number().over(last)).filter("_rank = 1").drop("_rank")


def encode_messages(spark: SparkSession, tables_dir: str, n: int = 3,
                    ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """The latest bars per symbol encoded as keyed JSON broker messages."""
    return encode(_latest_with_bar(spark, tables_dir, n, ingested_at))


def _publish_set(spark: SparkSession, tables_dir: str, n: int, ingested_at: dt.datetime, feed: Feed = LANDED) -> tuple[DataFrame, DataFrame]:
    """Configured symbols, and their latest bars with contract violations."""
    configured = configured_ids(read_table(spark, tables_dir, feed.symbols), "symbol").select(F.col("id").alias("symbol"))
    checked = ops.price_contract(_latest_with_bar(spark, tables_dir, n, ingested_at, feed))
    return configured, checked.join(configured, "symbol", "left_semi")


def _gate_report(configured: DataFrame, selected: DataFrame) -> DataFrame:
    per_symbol = selected.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if(F.size("violations") > 0).alias("bad"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("violations")))).alias("codes"))
    return configured.join(per_symbol, "symbol", "left").select(
        "symbol", F.coalesce("bars", F.lit(0)).alias("selected"), F.coalesce("bad", F.lit(0)).alias("invalid"),
        F.col("bars").isNull().alias("missing"), F.coalesce("codes", F.array().cast("array<string>")).alias("violations"))


def publish_prices_report(spark: SparkSession, tables_dir: str, n: int = 3,
                          ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """The publish gate per configured symbol: bars selected, invalid bars, and whether it lacks bars."""
    return _gate_report(*_publish_set(spark, tables_dir, n, ingested_at))


def publish_messages(spark: SparkSession, tables_dir: str, n: int = 3,
                     ingested_at: dt.datetime = DEFAULT_INGESTED_AT, feed: Feed = LANDED) -> DataFrame:
    """The gated publish set: latest n bars of every configured symbol as keyed messages.

    Raises ``PublishBlocked`` when a configured symbol has no intraday bars, a selected bar
    breaks the price contract, or nothing is selected. The error carries exact counts;
    ``publish_prices_report`` lists every symbol behind them.
    """
    configured, selected = _publish_set(spark, tables_dir, n, ingested_at, feed)
    checks = _gate_report(configured, selected).agg(
        F.coalesce(F.sum("selected"), F.lit(0)).alias("bars"), F.coalesce(F.sum("invalid"), F.lit(0)).alias("invalid"),
        F.count_if("missing").alias("missing")).first()
    if checks["missing"] or checks["invalid"] or not checks["bars"]:
        raise PublishBlocked(f"publish blocked: bars={checks['bars']} invalid={checks['invalid']} "
                             f"symbols without intraday bars={checks['missing']}; see publish_prices_report")
    return selected.select(
        F.col("symbol").alias("message_key"), "event_id", "event_time", message_value().alias("value")
    ).orderBy("message_key", "event_time")


def publish_prices(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                   topic: str = "prices", n: int = 3) -> DataFrame:
    """Whole publish job: gate, then send when a broker is given; returns the messages."""
    messages = publish_messages(spark, tables_dir, n)
    if bootstrap_servers:
        send_messages(messages, bootstrap_servers, topic)
    return messages
