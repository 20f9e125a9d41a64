"""Message parsing, routing and deduplication on rows built here (all made up for the tests)."""

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.operators import message_reports as reports
from quotelake.operators import messages as ops
from quotelake.plans import messages as plans
from quotelake.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 2, 15, 0, tzinfo=dt.timezone.utc)


def bar(**overrides):
    body = {
        "symbol": "AAA", "interval": "5m", "event_time": "2026-03-02T15:00:00Z", "open": 10.0, "high": 11.0,
        "low": 9.5, "close": 10.5, "adjusted_close": None, "volume": 100, "source": "yfinance",
        "ingested_at": "2026-03-02T15:05:00Z", "event_id": "id-1",
    }
    body.update(overrides)
    return json.dumps(body)


def envelopes(spark, rows):
    full = [(key, value, "prices", part, off, T0 + dt.timedelta(seconds=ts)) for key, value, part, off, ts in rows]
    return spark.createDataFrame(full, ENVELOPE)


CASES = [
    ("AAA", bar(), None),
    ("AAA", bar()[:-1], "MALFORMED_JSON"),
    ("AAA", "null", "MALFORMED_JSON"),
    ("AAA", "[1, 2]", "MALFORMED_JSON"),
    ("AAA", bar(open="10.0"), "MALFORMED_JSON"),
    ("AAA", bar(volume=1.5), "MALFORMED_JSON"),
    ("AAA", None, "MISSING_OR_INVALID_FIELD"),
    ("AAA", "", "MISSING_OR_INVALID_FIELD"),
    ("AAA", "{}", "MISSING_OR_INVALID_FIELD"),
    ("AAA", bar(close=None), "MISSING_OR_INVALID_FIELD"),
    ("BBB", bar(), "KEY_SYMBOL_MISMATCH"),
    ("aaa", bar(), "KEY_SYMBOL_MISMATCH"),
    (None, bar(), None),
    ("AAA", bar(interval="1d"), "UNSUPPORTED_INTERVAL"),
    ("AAA", bar(source="other"), "UNSUPPORTED_SOURCE"),
    ("AAA", bar(open=0), "NON_POSITIVE_PRICE"),
    ("AAA", bar(volume=-1), "NEGATIVE_VOLUME"),
    ("AAA", bar(high=9.0), "INVALID_OHLC"),
    ("AAA", bar(low=10.8), "INVALID_OHLC"),
    ("AAA", bar(adjusted_close=-5.0), None),
    ("AAA", bar(extra="x" * 3000), None),
    ("AAA", bar(event_time="2026-03-02T10:00:00-05:00"), None),
    ("AAA", bar(event_time="2026-03-02T15:00:00"), None),
]


def test_first_reason_of_each_case(spark):
    rows = [(key, value, 0, i, i) for i, (key, value, _) in enumerate(CASES)]
    out = ops.classify_messages(envelopes(spark, rows)).orderBy("kafka_offset").collect()
    assert [r["rejection_reason"] for r in out] == [expected for _, _, expected in CASES]


def test_nan_high_passes_the_stream_rules(spark):
    raw = bar().replace('"high": 11.0', '"high": NaN')
    out = ops.classify_messages(envelopes(spark, [("AAA", raw, 0, 0, 0)])).first()
    assert out["rejection_reason"] is None


def test_parse_keeps_other_fields_on_type_error(spark):
    parsed = ops.parse_messages(envelopes(spark, [("AAA", bar(open="1.5"), 0, 0, 0)])).first()
    assert parsed["open"] is None and parsed["high"] == 11.0 and parsed["corrupt_record"] is not None
    zoned = ops.parse_messages(envelopes(spark, [("AAA", bar(event_time="2026-03-02T10:00:00-05:00"), 0, 0, 0)])).first()
    assert zoned["event_time"] == dt.datetime(2026, 3, 2, 15, 0)


def test_dedup_keeps_first_arrival_even_when_prices_differ(spark):
    rows = [
        ("AAA", bar(close=10.6), 1, 5, 30),
        ("AAA", bar(close=10.5), 0, 9, 10),
        ("AAA", bar(close=10.7), 0, 3, 10),
        ("AAA", bar(event_id="id-2"), 0, 1, 50),
    ]
    kept = ops.dedup_events(ops.route_accepted(ops.classify(envelopes(spark, rows)))).orderBy("event_id").collect()
    assert [(r["event_id"], r["close"], r["kafka_offset"]) for r in kept] == [("id-1", 10.7, 3), ("id-2", 10.5, 1)]


def test_outcome_counts_laws_on_tables(spark, medium_dir):
    env = plans._envelopes(spark, medium_dir)
    counts = reports.stream_outcome_counts(env)
    total = counts.agg(F.sum("messages")).first()[0]
    assert total == env.count()
    accepted = counts.filter(F.col("outcome") == "ACCEPTED").agg(F.sum("messages")).first()[0]
    valid_ids = ops.route_accepted(ops.classify(env)).select("event_id").distinct().count()
    assert accepted == valid_ids


def test_outcome_counts_match_a_pandas_brute_force(spark, small_dir):
    env = plans._envelopes(spark, small_dir)
    classified = ops.classify(env).select(
        F.to_date("kafka_timestamp").alias("arrival_date"), "message_key", "rejection_reason",
        F.col("bar.event_id").alias("event_id"), "kafka_timestamp", "kafka_partition", "kafka_offset",
    ).toPandas()
    valid = classified[classified.rejection_reason.isna()].sort_values(["kafka_timestamp", "kafka_partition", "kafka_offset"])
    kept_index = valid.drop_duplicates("event_id", keep="first").index
    outcome = classified.rejection_reason.copy()
    outcome[classified.rejection_reason.isna()] = "DUPLICATE"
    outcome[kept_index] = "ACCEPTED"
    classified["outcome"] = outcome
    classified["message_key"] = classified.message_key.fillna("<null key>")
    expected = classified.groupby(["arrival_date", "message_key", "outcome"], dropna=False).size()
    got = reports.stream_outcome_counts(env).fillna({"message_key": "<null key>"}).toPandas().set_index(["arrival_date", "message_key", "outcome"])["messages"]
    assert expected.sort_index().to_dict() == got.sort_index().to_dict()


def test_routes_partition_the_input(spark, medium_dir):
    env = plans._envelopes(spark, medium_dir)
    classified = ops.classify(env)
    assert ops.route_accepted(classified).count() + ops.route_quarantine(classified).count() == env.count()


def test_watermark_replay_matches_a_direct_simulation(spark, small_dir):
    env = plans._envelopes(spark, small_dir)
    late = reports.watermark_late_data(env).select("kafka_partition", "kafka_offset").toPandas()
    valid = ops.route_accepted(ops.classify(env)).select(
        "kafka_partition", "kafka_offset", "event_time", "kafka_timestamp").toPandas()
    valid["hour"] = valid.kafka_timestamp.dt.floor("h")
    expected, mark = [], None
    for _, batch in valid.sort_values("hour").groupby("hour", sort=True):
        if mark is not None:
            expected += [(r.kafka_partition, r.kafka_offset) for r in batch.itertuples() if r.event_time <= mark]
        top = batch.event_time.max() - pd.Timedelta(minutes=30)
        mark = top if mark is None else max(mark, top)
    assert sorted(expected) == sorted(map(tuple, late.itertuples(index=False)))


def test_lost_bars_match_a_direct_simulation_and_are_parsed_once(spark):
    draw, hour, arrived = random.Random(4), dt.timedelta(hours=1), []
    for offset in range(300):  # made-up messages: ids come with several event times, some messages without a broker time
        sent, at = T0 + draw.randrange(8) * hour, None if offset % 29 == 7 else T0 + draw.randrange(10) * hour
        arrived.append((f"id-{draw.randrange(90)}", sent, at, offset))
    lost = reports.lost_bars(spark.createDataFrame(
        [("AAA", bar(event_id=i, event_time=sent.isoformat()), "prices", 0, offset, at) for i, sent, at, offset in arrived], ENVELOPE))
    found = {r["event_id"]: r["kafka_offset"] for r in lost.collect()}

    def late(sent, at):
        earlier = [s for _, s, a, _ in arrived if a is None or a < at]
        return bool(earlier) and sent <= max(earlier) - hour / 2

    timed = [m for m in arrived if m[2]]
    in_time = {i for i, sent, at, _ in timed if not late(sent, at)}
    expected = {i: offset for i, _, _, offset in sorted(timed, key=lambda m: m[2:], reverse=True) if i not in in_time}
    assert found == expected and expected and in_time
    assert lost._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Generate inline") == 1


def test_duplicate_conflicts_keep_first_close(spark):
    rows = [("AAA", bar(close=10.6), 0, 2, 20), ("AAA", bar(close=10.5), 0, 1, 10), ("AAA", bar(close=10.5), 0, 1, 10)]
    out = reports.duplicate_conflicts(ops.route_accepted(ops.classify(envelopes(spark, rows)))).first()
    assert (out["messages"], out["versions"], out["kept_close"], out["min_close"], out["max_close"]) == (3, 2, 10.5, 10.5, 10.6)


@pytest.mark.parametrize("n", [1, 20])
def test_list_accepted_ranks(spark, small_dir, n):
    dedup = plans.dedup_events(spark, small_dir)
    top = reports.list_accepted(dedup, n).collect()
    assert [r["rank"] for r in top] == list(range(1, min(n, dedup.count()) + 1))
