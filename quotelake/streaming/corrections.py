"""Corrections of price bars as a stream: a bar sent again with other values.

The accepted bars keep the first version of every bar. This job reports each later version, however late it
comes. It keeps, for every event id, the values and place of the last message it saw, so a correction is told
by comparing a message with the one just before it. The state and the source's offsets lie in one checkpoint and the
output is committed batch by batch, so a restart neither loses nor repeats a correction.

The state lives in RocksDB on the executors' disks, as it grows with the number of bars; it can be told to forget bars
after a time without news. Calling Python for every bar would take far longer than comparing its messages, so bars are
dealt into many small buckets by a hash of their id, and each bucket is compared in one call.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotelake.operators.messages import classify, route_accepted
from quotelake.schemas import LINEAGE_COLUMNS

BAR_VALUES = ["open", "high", "low", "close", "adjusted_close", "volume"]
BUCKETS = 1 << 17  # part of the state's key, so a checkpoint holds for one number only

# A message's place in the order comes first. Its values travel as one text, which keeps null apart from NaN and every digit of a number.
MESSAGE = ["event_id", "sent", "kafka_partition", "kafka_offset", "kafka_topic", "bar_values", "symbol", "event_micros"]
FOUND = ("event_id string, sent long, kafka_partition int, kafka_offset long, kafka_topic string, bar_values string, symbol string,"
         " event_micros long, correction_no int, previous string")
STATE = ("bars map<string, struct<sent: long, kafka_partition: int, kafka_offset: long, kafka_topic: string, bar_values: string,"
         " corrections: int, seen_ms: long>>")

CORRECTIONS = ("event_id string, correction_no int, symbol string, event_time timestamp, open double, high double, low double,"
               " close double, adjusted_close double, volume bigint, previous_close double, changed_fields array<string>,"
               " kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp")

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _compare(forget_after_ms: int | None):
    def corrections(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:  # no bar of the bucket had news
            state.remove()
            return
        bars = dict(state.get[0]) if state.exists else {}
        now = 0
        if forget_after_ms:
            now = state.getCurrentProcessingTimeMs()
            bars = {event_id: bar for event_id, bar in bars.items() if bar[-1] + forget_after_ms > now}
        found = []
        for message in sorted(row for part in parts for row in zip(*[part[c].tolist() for c in MESSAGE])):
            event_id, place, values = message[0], message[1:5], message[5]
            bar = bars.get(event_id)
            count = 0
            if bar is not None:
                if place <= tuple(bar[:4]):
                    continue  # a copy of a message that was seen
                count = bar[5]
                if values != bar[4]:
                    count += 1
                    found.append((*message, count, bar[4]))
            bars[event_id] = (*place, values, count, now)
        state.update((bars,))
        if forget_after_ms:
            state.setTimeoutDuration(forget_after_ms)
        if found:
            yield pd.DataFrame(found, columns=[f.split()[0] for f in FOUND.split(", ")])
    return corrections


def bar_corrections(envelopes: DataFrame, forget_after_ms: int | None = None) -> DataFrame:
    """The corrections in a stream of envelopes that comes in order of broker time, with the columns of CORRECTIONS.

    ``forget_after_ms`` drops the state of a bar that had no message for so long; a later message then counts as its first.
    """
    texts = [F.coalesce((F.col(c) + F.lit(0)).cast("string"), F.lit("")) for c in BAR_VALUES]  # adding 0 turns -0.0 into 0.0
    messages = route_accepted(classify(envelopes)).select(
        F.pmod(F.xxhash64("event_id"), F.lit(BUCKETS)).alias("bucket"), "event_id", F.unix_micros("kafka_timestamp").alias("sent"),
        "kafka_partition", "kafka_offset", "kafka_topic", F.concat_ws(",", *texts).alias("bar_values"),
        "symbol", F.unix_micros("event_time").alias("event_micros"))
    timeout = GroupStateTimeout.ProcessingTimeTimeout if forget_after_ms else GroupStateTimeout.NoTimeout
    found = messages.groupBy("bucket").applyInPandasWithState(_compare(forget_after_ms), FOUND, STATE, "append", timeout)
    text = lambda name, of="bar_values": F.nullif(F.split(of, ",")[BAR_VALUES.index(name)], F.lit(""))
    value = lambda name, of="bar_values": text(name, of).cast("bigint" if name == "volume" else "double")
    differs = [F.when(~text(name).eqNullSafe(text(name, "previous")), F.lit(name)) for name in BAR_VALUES]
    changed = F.filter(F.array(*differs), lambda name: name.isNotNull())
    return found.select(
        "event_id", "correction_no", "symbol", F.timestamp_micros("event_micros").alias("event_time"), *[value(c).alias(c) for c in BAR_VALUES],
        value("close", "previous").alias("previous_close"), changed.alias("changed_fields"),
        *[F.timestamp_micros("sent").alias(c) if c == "kafka_timestamp" else F.col(c) for c in LINEAGE_COLUMNS])


def run_corrections(envelopes: DataFrame, root: str, every: str | None = None, forget_after_ms: int | None = None) -> None:
    """Write the corrections below ``root`` until the input that is there is used up, or with ``every`` until stopped."""
    spark = envelopes.sparkSession
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)
    try:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        query = (bar_corrections(envelopes, forget_after_ms).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start(f"{root}/corrections"))
    finally:  # the query keeps the setting it was started with
        if before is None:
            spark.conf.unset(provider)
        else:
            spark.conf.set(provider, before)
    query.awaitTermination()


def read_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The committed corrections below ``root``."""
    return spark.read.schema(CORRECTIONS).parquet(f"{root}/corrections")
