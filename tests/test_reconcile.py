"""Streamed bars against exported ones, and series documents as received, on rows made up for the tests."""

import datetime as dt
import json
import os

from quotelake.operators.message_reports import reconcile_bars
from quotelake.plans.snapshot import raw_series_snapshot

BARS = "event_id string, symbol string, event_time timestamp, open double, high double, low double, close double, volume bigint"


def bar(key, symbol="AAA", day=2, close=1.0, volume=5):
    return (key, symbol, dt.datetime(2026, 3, day, 15), 1.0, float("nan"), 1.0, close, volume)


def test_counts_missing_differing_and_extra_bars(spark):
    exported = spark.createDataFrame([bar("same"), bar("other"), bar("absent"), bar("null", volume=None), bar("b", "BBB")], BARS)
    streamed = spark.createDataFrame([bar("same"), bar("other", close=2.0), bar("null", volume=None), bar("more", " aaa"),
                                      bar("b", "AAA"), bar("unexported day", day=3), bar("c", "CCC")], BARS)
    day = dt.date(2026, 3, 2)
    # "b" is exported for BBB but streamed as AAA: matched there, extra here
    assert sorted(tuple(r) for r in reconcile_bars(exported, streamed).collect()) == [("AAA", day, 4, 3, 1, 1, 2), ("BBB", day, 1, 1, 0, 0, 0)]
