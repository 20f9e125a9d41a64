"""Corrections of bars against brute force, with the job stopped and started again (messages made up for the tests)."""

import datetime as dt
import json
import os
import random

import pandas as pd
from quotelake.streaming import corrections

T = dt.datetime(2026, 3, 2, 15, 0)
FIELDS = corrections.BAR_VALUES


def message(offset, event_id, values, late=0):
    body = json.dumps({"symbol": "AAA", "interval": "5m", "event_time": "2026-03-02T15:00:00Z", **dict(zip(FIELDS, values)),
                       "source": "yfinance", "ingested_at": "2026-03-02T16:00:00Z", "event_id": event_id})
    return ("AAA", body, "prices", offset % 3, offset, T + dt.timedelta(seconds=offset // 4, days=late))


def expected(messages):
    found, last = [], {}
    for _, body, topic, partition, offset, sent in sorted(set(messages), key=lambda m: (m[5], m[3], m[4])):
        bar = json.loads(body)
        values = [bar[f] for f in FIELDS]
        if values[0] <= 0:
            continue
        before, count = last.get(bar["event_id"], (None, 0))
        if before is not None and values != before:
            count += 1
            found.append((bar["event_id"], count, *values, before[3], [f for f, a, b in zip(FIELDS, values, before) if a != b], partition, offset))
        last[bar["event_id"]] = (values, count)
    return sorted(found)


class Memory:
    """The state of one bucket, with a clock that the test sets."""

    hasTimedOut, exists, now = False, False, 0

    def update(self, value):
        self.get, self.exists = value, True

    def getCurrentProcessingTimeMs(self):
        return self.now

    def setTimeoutDuration(self, duration):
        pass


def test_a_bar_without_news_is_forgotten_while_others_of_its_bucket_stay():
    compare, state = corrections._compare(forget_after_ms=100), Memory()
    found = []
    for now, event_id, values in ((0, "a", "1"), (0, "b", "1"), (60, "b", "2"), (120, "a", "2"), (130, "b", "3")):
        state.now = now
        row = pd.DataFrame([(event_id, now, 0, now, "prices", values, "AAA", 0)], columns=corrections.MESSAGE)
        found += [tuple(r) for part in compare((0,), iter([row]), state) for r in part[["event_id", "correction_no", "previous"]].values]
    assert found == [("b", 1, "1"), ("b", 2, "2")]
