"""Reports over classified price messages.

Every report is an aggregation that Spark can pre-aggregate in each task before the shuffle,
so a hot symbol, key or event id never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.identity import price_event_id
from quotelake.functions.text import clean_identifier
from quotelake.functions.timeparse import exchange_date
from quotelake.operators.messages import ARRIVAL_ORDER, classify, dedup_events, route_accepted
from quotelake.schemas import ACCEPTED_COLUMNS

WATERMARK_DELAY_MINUTES = 30
BAR_MINUTES = 5


def stream_outcome_counts(envelopes: DataFrame) -> DataFrame:
    """Per UTC arrival date and key as sent: messages ACCEPTED, DUPLICATE or rejected by reason.

    One lineage, parsed once: messages collapse to one row per (arrival date, key, reason,
    event id) with a count and the earliest arrival (a partial aggregate); a window over the
    event id, whose groups are already collapsed, marks the group holding the id's first
    valid message; a last aggregate counts per (arrival date, key, reason).
    """
    group = ["arrival_date", "message_key"]
    classified = classify(envelopes).select(
        F.to_date("kafka_timestamp").alias("arrival_date"),
        "message_key",
        "rejection_reason",
        F.when(F.col("rejection_reason").isNull(), F.col("bar")["event_id"]).alias("event_id"),
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
    )
    collapsed = classified.groupBy(*group, "rejection_reason", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival").alias("first")
    )
    valid = F.col("rejection_reason").isNull()
    # rejected messages are already one row per group; their own keys keep them from meeting in one partition
    per_id = Window.partitionBy("event_id", *[F.when(~valid, F.col(c)) for c in (*group, "rejection_reason")], valid)
    first_valid = F.min(F.when(valid, F.struct("first", *group))).over(per_id)
    marked = collapsed.withColumn("kept", valid & (F.struct("first", *group) == first_valid))
    counts = marked.groupBy(*group, "rejection_reason").agg(
        F.sum("n").alias("messages"), F.count_if("kept").alias("kept")
    )
    outcomes = F.when(
        F.col("rejection_reason").isNotNull(),
        F.array(F.struct(F.col("rejection_reason").alias("outcome"), F.col("messages").alias("m"))),
    ).otherwise(F.array(
        F.struct(F.lit("ACCEPTED").alias("outcome"), F.col("kept").alias("m")),
        F.struct(F.lit("DUPLICATE").alias("outcome"), (F.col("messages") - F.col("kept")).alias("m")),
    ))
    return (
        counts.select(*group, F.inline(outcomes))
        .filter(F.col("m") > 0)
        .select(*group, "outcome", F.col("m").cast("bigint").alias("messages"))
    )


def output_counts(envelopes: DataFrame) -> DataFrame:
    """Rows on each side of the stream output: distinct valid event ids and rejected messages."""
    classified = classify(envelopes)
    valid_id = F.when(F.col("rejection_reason").isNull(), F.col("bar")["event_id"])
    totals = classified.agg(
        F.count_distinct(valid_id).alias("accepted"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("quarantine"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("accepted").alias("side"), F.col("accepted").alias("row_count")),
                F.struct(F.lit("quarantine").alias("side"), F.col("quarantine").alias("row_count")),
            )
        )
    )


def list_accepted(deduplicated: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` kept bars by event time, then event id (byte order), ranked from 1."""
    order = [F.col("event_time").asc(), F.col("event_id").asc()]
    top = deduplicated.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "event_id", "symbol", "event_time", "kafka_partition", "kafka_offset",
    )


def list_quarantine(quarantined: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` quarantined messages by broker partition and offset."""
    return quarantined.orderBy("kafka_partition", "kafka_offset").limit(n).select(
        "rejection_reason", "message_key", "raw_value", "kafka_partition", "kafka_offset"
    )


def rejection_reason_counts(envelopes: DataFrame) -> DataFrame:
    """Rejected messages per reason and broker partition, with distinct non-null keys."""
    rejected = classify(envelopes).filter(F.col("rejection_reason").isNotNull())
    return rejected.groupBy("rejection_reason", "kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_key").alias("distinct_keys"),
    )


def arrival_delay_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol as sent: approximate p50/p90/p99 of broker time minus bar time, in seconds.

    ``late_share`` is the exact fraction of rows more than the watermark delay plus one bar late.
    """
    delay = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1000000.0)
    late_after = float((WATERMARK_DELAY_MINUTES + BAR_MINUTES) * 60)
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        accepted.select("symbol", delay.alias("delay_seconds"))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            q.alias("q"),
            F.avg(F.when(F.col("delay_seconds") > late_after, 1.0).otherwise(0.0)).alias("late_share"),
        )
        .select("symbol", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"), "late_share")
    )


def approx_distinct_bars(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event date: approximate distinct event ids (HyperLogLog++) and exact messages."""
    return accepted.groupBy("event_date").agg(
        F.approx_count_distinct("event_id", rsd).alias("distinct_bars"),
        F.count(F.lit(1)).alias("messages"),
    )


def bar_coverage(deduplicated: DataFrame) -> DataFrame:
    """Per symbol as sent and New York trading date: distinct bars, first and last bar time."""
    return (
        deduplicated.withColumn("trade_date", exchange_date(F.col("event_time")))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count_distinct("event_time").alias("bars"),
            F.min("event_time").alias("first_bar"),
            F.max("event_time").alias("last_bar"),
        )
    )


VERSION_COLUMNS = ["open", "high", "low", "close", "adjusted_close", "volume"]


def duplicate_conflicts(accepted: DataFrame) -> DataFrame:
    """Event ids re-sent with differing values: versions, messages and the close that is kept.

    Grouping keys treat NaN as equal to NaN and null as equal to null. Rows collapse to one
    per (id, version) first, so a heavily re-sent id is pre-aggregated in every task.
    """
    per_version = accepted.groupBy("event_id", *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
    )
    finite_close = F.when(~F.isnan("close"), F.col("close"))
    return (
        per_version.groupBy("event_id")
        .agg(
            F.sum("n").alias("messages"),
            F.count(F.lit(1)).alias("versions"),
            F.min(F.struct("first", "close"))["close"].alias("kept_close"),
            F.min(finite_close).alias("min_close"),
            F.max(finite_close).alias("max_close"),
        )
        .filter(F.col("versions") >= 2)
    )


def message_id_mismatch(accepted: DataFrame) -> DataFrame:
    """Valid messages whose sent id differs from the id recomputed from the bar."""
    expected = price_event_id(F.col("source"), clean_identifier(F.col("symbol")),
                              F.col("interval"), F.col("event_time"))
    return (
        accepted.withColumn("expected_id", expected)
        .filter(~F.col("event_id").eqNullSafe(F.col("expected_id")))
        .select("kafka_topic", "kafka_partition", "kafka_offset", "symbol", "event_time",
                F.col("event_id").alias("sent_id"), "expected_id")
    )


def _marked_late(accepted: DataFrame, delay_minutes: int) -> DataFrame:
    """Accepted messages with the ``watermark`` in force in their hour, and whether they are ``late``.

    There is one watermark per hour of broker time, however many messages an hour has, so the watermarks are
    broadcast and the messages stay where they are.
    """
    timed = accepted.withColumn("batch_hour", F.date_trunc("hour", "kafka_timestamp"))
    hourly = timed.groupBy("batch_hour").agg(F.max("event_time").alias("hour_max"))
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    marks = hourly.select(
        "batch_hour",
        (F.max("hour_max").over(earlier) - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")).alias("watermark"),
    )
    late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    return timed.join(F.broadcast(marks), "batch_hour").drop("batch_hour").withColumn("late", late)


def replayed_by_hour(envelopes: DataFrame, delay_minutes: int = WATERMARK_DELAY_MINUTES) -> DataFrame:
    """Valid messages with the ``watermark`` in force when the table is replayed hour by hour, and whether they are late.

    Batch b holds the messages of one UTC hour of broker time; before it the watermark is the
    largest valid event time of earlier batches minus the delay.
    """
    return _marked_late(route_accepted(classify(envelopes)), delay_minutes)


def watermark_late_data(envelopes: DataFrame, delay_minutes: int = WATERMARK_DELAY_MINUTES) -> DataFrame:
    """Valid messages an event-time watermark drops when the table is replayed hour by hour."""
    return replayed_by_hour(envelopes, delay_minutes).filter("late").select(
        "kafka_topic", "kafka_partition", "kafka_offset", "event_id", "symbol", "event_time",
        "kafka_timestamp", "watermark",
    )


def lost_bars(envelopes: DataFrame, delay_minutes: int = WATERMARK_DELAY_MINUTES) -> DataFrame:
    """The first message of every event id of which all valid messages were late in the replay.

    Messages of one id, event time and hour of arrival are late together, so the first stands for all of them. The
    watermarks and the late test both read these firsts, and the messages are parsed and shuffled once. Every step
    combines rows in each task first, so a much repeated id is no hot key.
    """
    row = F.struct(*ARRIVAL_ORDER, F.struct(*ACCEPTED_COLUMNS).alias("bar"))
    firsts = (route_accepted(classify(envelopes)).groupBy("event_id", "event_time", F.date_trunc("hour", "kafka_timestamp"))
              .agg(F.min(row).alias("first")).select("first.bar.*"))
    per_id = _marked_late(firsts, delay_minutes).groupBy("event_id").agg(
        F.bool_and("late").alias("lost"), F.min(F.when(F.col("late"), row)).alias("first"))
    return per_id.filter("lost").select("first.bar.*")


COMPARED_VALUES = ["open", "high", "low", "close", "volume"]


def reconcile_bars(exported: DataFrame, streamed: DataFrame) -> DataFrame:
    """Per symbol and New York date with exported bars: how the streamed bars agree with them.

    Both sides hold one row per ``event_id``. A streamed bar is extra when no exported bar of its own symbol
    has its id, so one joined pair can count for the exported bar's symbol and for the streamed one's.
    """
    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select("event_id", F.struct(clean_identifier(F.col("symbol")).alias("symbol"), exchange_date(F.col("event_time")).alias("trade_date"),
                                                *COMPARED_VALUES).alias(name))

    e, s = F.col("e"), F.col("s")
    both = e.isNotNull() & s.isNotNull()
    same = F.lit(True)
    for c in COMPARED_VALUES:
        same = same & e[c].eqNullSafe(s[c])

    def counts(of: Column, exported: Column, matched: Column, differing: Column, extra: Column) -> Column:
        flags = {"exported": exported, "matched": matched, "differing": differing, "extra": extra}
        return F.struct(of["symbol"].alias("symbol"), of["trade_date"].alias("trade_date"), *[f.cast("int").alias(n) for n, f in flags.items()])

    no = F.lit(False)
    is_extra = s.isNotNull() & ~F.coalesce(e["symbol"] == s["symbol"], no)
    pairs = side(exported, "e").join(side(streamed, "s"), "event_id", "full")
    facts = pairs.select(F.inline(F.array(counts(e, e.isNotNull(), both, both & ~same, no), counts(s, no, no, no, is_extra))))
    totals = facts.groupBy("symbol", "trade_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("exported", "matched", "differing", "extra")])
    return totals.filter((F.col("exported") > 0) & F.col("symbol").isNotNull()).select(
        "symbol", "trade_date", "exported", "matched", (F.col("exported") - F.col("matched")).alias("missing"), "differing", "extra")


def deduplicated_messages(envelopes: DataFrame) -> DataFrame:
    return dedup_events(route_accepted(classify(envelopes)))
