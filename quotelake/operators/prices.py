"""Provider price rows: typing, identity, the batch contract and per-symbol selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.identity import price_event_id
from quotelake.functions.rules import Rule, all_matches, computed_once, not_finite
from quotelake.functions.text import clean_identifier, text_to_double, text_to_truncated_long
from quotelake.functions.timeparse import exchange_date, provider_time, provider_time_iso

PROVIDER_SOURCE = "yfinance"
DAILY, INTRADAY = "1d", "5m"
LOOKBACK_DAYS = 365

PRICE_COLUMNS = [
    "file_path", "line_no", "symbol", "interval", "event_time", "open", "high", "low", "close",
    "adjusted_close", "volume", "source", "ingested_at", "event_id",
]


def normalize_event_time(scanned: DataFrame) -> DataFrame:
    """Provider time text to a UTC instant, with whether it carried a zone and any error."""
    parsed = F.col("_time")
    return scanned.withColumn("_time", provider_time(F.col("time_text"))).select(
        "file_path", "line_no", "time_text",
        parsed["event_time"].alias("event_time"),
        parsed["zoned"].alias("zoned"),
        parsed["time_error"].alias("time_error"),
    )


def normalize_prices(scanned: DataFrame, ingested_at: dt.datetime | Column,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Type scanned export rows as price bars; no row is dropped or deduplicated.

    Keeps ``path_symbol`` and ``as_of`` (plus any ``keep`` columns) next to the bar columns
    for the contract, the selections and the raw snapshot.
    """
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    symbol = clean_identifier(F.col("path_symbol"))
    event_time = F.col("_time")["event_time"]
    source = F.lit(PROVIDER_SOURCE)
    timed = computed_once(scanned, "_time", provider_time(F.col("time_text")))
    return timed.select(
        "file_path",
        "line_no",
        symbol.alias("symbol"),
        "interval",
        event_time.alias("event_time"),
        text_to_double(F.col("open_text")).alias("open"),
        text_to_double(F.col("high_text")).alias("high"),
        text_to_double(F.col("low_text")).alias("low"),
        text_to_double(F.col("close_text")).alias("close"),
        text_to_double(F.col("adj_close_text")).alias("adjusted_close"),
        text_to_truncated_long(F.col("volume_text")).alias("volume"),
        source.alias("source"),
        stamp.alias("ingested_at"),
        price_event_id(source, symbol, F.col("interval"), event_time).alias("event_id"),
        "path_symbol",
        "as_of",
        *keep,
    )


def price_rules(bars: DataFrame | None = None) -> list[Rule]:
    """Every batch rule for a price bar, in reporting order."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    adj, vol = F.col("adjusted_close"), F.col("volume")
    symbol_length = F.length(F.col("path_symbol"))
    bad_price = F.lit(False)
    for p in (o, h, lo, c):
        bad_price = bad_price | (p.isNotNull() & ((p <= 0) | not_finite(p)))
    all_prices = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    return [
        ("INVALID_SYMBOL", symbol_length.isNull() | (symbol_length < 1) | (symbol_length > 20)),
        ("INVALID_INTERVAL", ~F.col("interval").isin(DAILY, INTRADAY) | F.col("interval").isNull()),
        ("INVALID_TIME", F.col("event_time").isNull()),
        ("MISSING_FIELD", o.isNull() | h.isNull() | lo.isNull() | c.isNull() | vol.isNull()),
        ("NON_POSITIVE_PRICE", bad_price),
        ("INVALID_ADJUSTED_CLOSE", adj.isNotNull() & ((adj <= 0) | not_finite(adj))),
        ("NEGATIVE_VOLUME", vol < 0),
        ("INVALID_OHLC", all_prices & ((h < F.greatest(o, lo, c)) | (lo > F.least(o, h, c)))),
    ]


def price_contract(bars: DataFrame) -> DataFrame:
    """Adds ``violations``: every price rule a bar breaks, in rule order; empty when valid."""
    return bars.withColumn("violations", all_matches(price_rules()))


def in_trailing_year(bars: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Daily bars whose New York date is within the trailing window of their own download date (``as_of``).

    Both ends are included; bars without a time are excluded; repeats are kept.
    """
    local_date = exchange_date(F.col("event_time"))
    return bars.filter((F.col("interval") == DAILY) & F.col("event_time").isNotNull()
                       & local_date.between(F.date_sub("as_of", lookback_days), F.col("as_of")))


def trailing_price_window(bars: DataFrame, as_of: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The bars of one download date that ``in_trailing_year`` selects."""
    return in_trailing_year(bars.filter(F.col("as_of") == F.to_date(F.lit(as_of))), lookback_days)


def latest_bars(bars: DataFrame, n: int = 3) -> DataFrame:
    """The last ``n`` intraday bars per symbol from its newest intraday file, valid or not.

    The newest file per symbol is picked by a per-symbol maximum (a small aggregate over
    files); only its rows enter the ranking window, which Spark limits per task first.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    intraday = bars.filter(F.col("interval") == INTRADAY)
    newest = (
        intraday.select("symbol", "as_of", "file_path").distinct()
        .groupBy("symbol")
        .agg(F.max(F.struct("as_of", "file_path"))["file_path"].alias("file_path"))
    )
    chosen = intraday.join(newest, ["symbol", "file_path"], "left_semi")
    w = Window.partitionBy("symbol").orderBy(F.col("event_time").desc_nulls_last(), F.col("line_no").desc())
    return (
        chosen.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
    )


def union_sources(scanned: DataFrame) -> DataFrame:
    """Provider rows of daily files as received, one shape for every file.

    Cells stay text; the time becomes ISO text with its offset after exchange localization.
    """
    return scanned.filter(F.col("interval") == DAILY).select(
        "file_path",
        "line_no",
        clean_identifier(F.col("path_symbol")).alias("symbol"),
        F.lit(DAILY).alias("interval"),
        provider_time_iso(F.col("time_text")).alias("event_time_text"),
        "open_text", "high_text", "low_text", "close_text", "adj_close_text", "volume_text",
    )


def retime_history(window_bars: DataFrame, repeat: int, base: dt.datetime) -> DataFrame:
    """Replay each symbol's stored bars as a fresh five-minute series.

    Bars are numbered 0..n-1 per symbol by time; output i (of n * repeat) takes bar i mod n
    at ``base + 5 * i`` minutes with an id for the new time. The repeat is an ``explode`` of
    a sequence, so every output row is produced inside the task that holds its bar.
    """
    if repeat < 1:
        raise ValueError("repeat must be at least 1")
    order = Window.partitionBy("symbol").orderBy("event_time", "line_no", "file_path")
    numbered = window_bars.select(
        "symbol", "open", "high", "low", "close", "adjusted_close", "volume",
        (F.row_number().over(order) - 1).alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"),
    )
    base_ts = F.date_trunc("minute", F.lit(base).cast("timestamp"))
    seq = (F.col("r") * F.col("n") + F.col("idx")).cast("int")
    new_time = F.timestamp_add("MINUTE", seq * 5, base_ts)
    source, interval = F.lit(PROVIDER_SOURCE), F.lit(INTRADAY)
    return numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeat - 1))).alias("r")).select(
        "symbol",
        seq.alias("seq"),
        interval.alias("interval"),
        new_time.alias("event_time"),
        "open", "high", "low", "close", "adjusted_close", "volume",
        price_event_id(source, F.col("symbol"), interval, new_time).alias("event_id"),
    )


PROFILE_COLUMNS = ["symbol", "event_time", "open", "high", "low", "close", "adjusted_close", "volume"]


def profile_prices(bars: DataFrame) -> DataFrame:
    """Per interval and column: type name, rows and missing values (null or NaN).

    One aggregation over the bars, then a reshape of its few result rows.
    """
    types = {f.name: f.dataType.simpleString() for f in bars.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILE_COLUMNS:
        missing = F.col(c).isNull()
        if types[c] == "double":
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"m_{c}"))
    per_interval = bars.groupBy("interval").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"m_{c}").alias("missing"))
        for c in PROFILE_COLUMNS
    ])
    return per_interval.select("interval", "rows", F.inline(entries)).select(
        "interval", "column_name", "data_type", "rows", F.col("missing").cast("bigint")
    )


RESTATED_VALUES = ["open", "high", "low", "close", "adjusted_close", "volume"]


def export_restatements(bars: DataFrame) -> DataFrame:
    """Daily bars whose values differ between download dates (provider restatements).

    Bars are grouped by what their id is a hash of, and ids are computed for the restated ones only: the long random
    text would be most of what the shuffles move. Null equals null and NaN equals NaN among the values. Rows without a
    valid time have no id and are left out.
    """
    daily = bars.filter((F.col("interval") == DAILY) & F.col("event_time").isNotNull())
    return (
        daily.groupBy("source", "symbol", "event_time")
        .agg(
            F.count_distinct("as_of").alias("downloads"),
            F.count_distinct(F.struct(*RESTATED_VALUES)).alias("versions"),
            F.min("adjusted_close").alias("min_adjusted_close"),
            F.max("adjusted_close").alias("max_adjusted_close"),
        )
        .filter((F.col("downloads") >= 2) & (F.col("versions") > 1))
        .select(price_event_id(F.col("source"), F.col("symbol"), F.lit(DAILY), F.col("event_time")).alias("event_id"),
                "symbol", "event_time", "downloads", "versions", "min_adjusted_close", "max_adjusted_close")
    )
