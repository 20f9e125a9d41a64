"""Five-minute bars seen by exchange session: daily bars built from them, and the stretches that are missing.

A session runs from 09:30 to 16:00 New York time, so its UTC hours move with the clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.rules import not_finite
from quotelake.functions.text import clean_identifier
from quotelake.functions.timeparse import EXCHANGE_ZONE, exchange_date
from quotelake.operators.messages import ARRIVAL_ORDER
from quotelake.operators.prices import DAILY

BAR_SECONDS = 300
OPENS_AT = 9 * 3600 + 30 * 60
SESSION_BARS = 78
VALUES = ["open", "high", "low", "close", "volume"]


def seconds_since_open(instant: Column) -> Column:
    """Seconds from 09:30 of the same New York day, negative before it; a fraction for parts of a second."""
    local = F.from_utc_timestamp(instant, EXCHANGE_ZONE)
    return (F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))) / 1_000_000 - OPENS_AT


def session_bars(deduplicated: DataFrame, provider_bars: DataFrame) -> DataFrame:
    """One daily bar per symbol and session, from its five-minute bars, beside the provider's own daily bar.

    ``deduplicated`` are streamed bars, one per event id; if a symbol still has several at one time, the first to arrive
    counts. Opens and closes are extremes by time, so that every task sums up its part of a session by itself.
    """
    in_session = F.col("since_open").between(0, SESSION_BARS * BAR_SECONDS - 0.000001)
    finite = ~(not_finite(F.col("open")) | not_finite(F.col("high")) | not_finite(F.col("low")) | not_finite(F.col("close")))
    first = (deduplicated.withColumn("since_open", seconds_since_open(F.col("event_time"))).filter(in_session & finite)
             .groupBy(clean_identifier(F.col("symbol")).alias("symbol"), "event_time")
             .agg(F.min(F.struct(*ARRIVAL_ORDER, *VALUES)).alias("bar")))
    built = first.groupBy("symbol", exchange_date(F.col("event_time")).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min(F.struct("event_time", "bar.open"))["open"].alias("open"), F.max("bar.high").alias("high"), F.min("bar.low").alias("low"),
        F.max(F.struct("event_time", "bar.close"))["close"].alias("close"), F.sum("bar.volume").alias("volume"))
    newest = (provider_bars.filter((F.col("interval") == DAILY) & F.col("event_time").isNotNull())
              .groupBy("symbol", exchange_date(F.col("event_time")).alias("trade_date"))
              .agg(F.max(F.struct("as_of", "file_path", "line_no", *VALUES)).alias("own")))
    return built.join(newest, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", "bars", *VALUES, *[F.col(f"own.{v}").alias(f"provider_{v}") for v in VALUES])


def missing_bar_runs(deduplicated: DataFrame, provider_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Longest runs of five-minute bars that a configured symbol lacks within one session.

    ``symbols`` has one row per configured symbol. Sessions are the days for which the provider has any daily bar, between the
    first and the last day of the stream. That calendar, some 250 days a year, is read once and laid out for every symbol;
    the bars a symbol has in a session fit in one short array, and the gaps between its entries are the runs.
    """
    bars = deduplicated.select(clean_identifier(F.col("symbol")).alias("symbol"), "event_time", exchange_date(F.col("event_time")).alias("trade_date"))
    span = bars.agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last")).first()
    sessions = provider_bars.filter(F.col("interval") == DAILY).select(exchange_date(F.col("event_time")).alias("day")).filter(
        F.col("day").between(F.lit(span["first"]), F.lit(span["last"]))).distinct()
    calendar = F.array(*[F.lit(r["day"]) for r in sessions.collect()]).cast("array<date>")
    number = seconds_since_open(F.col("event_time")) / BAR_SECONDS
    have = (bars.withColumn("number", number).filter((F.col("number") == F.floor("number")) & F.col("number").between(0, SESSION_BARS - 1))
            .groupBy("symbol", "trade_date").agg(F.array_sort(F.collect_set(F.col("number").cast("int"))).alias("have")))
    # a run lies between two neighbours among the bars at hand, with one imagined before and one after the session
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("have", F.array().cast("array<int>")), F.array(F.lit(SESSION_BARS)))
    gaps = F.filter(F.arrays_zip(F.slice("edges", 1, F.size("edges") - 1).alias("before"), F.slice("edges", 2, F.size("edges") - 1).alias("after")),
                    lambda g: g["after"] - g["before"] > 1)
    opens = F.col("trade_date").cast("timestamp_ntz").cast("timestamp")
    time_of = lambda n: F.to_utc_timestamp(F.timestamp_add("SECOND", F.lit(OPENS_AT) + n * BAR_SECONDS, opens), EXCHANGE_ZONE)
    return (symbols.select("symbol", F.explode(calendar).alias("trade_date")).join(have, ["symbol", "trade_date"], "left")
            .withColumn("edges", edges).select("symbol", "trade_date", F.explode(gaps).alias("gap"))
            .select("symbol", "trade_date", time_of(F.col("gap.before") + 1).alias("first_missing"), time_of(F.col("gap.after") - 1).alias("last_missing"),
                    (F.col("gap.after") - F.col("gap.before") - 1).cast("long").alias("bars")))
