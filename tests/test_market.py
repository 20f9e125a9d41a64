"""Sessions, returns and known series against brute force, on rows made up for the tests."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from quotelake.operators import adjustments, returns, sessions

NEW_YORK = ZoneInfo("America/New_York")
STREAMED = ("symbol string, event_time timestamp, open double, high double, low double, close double, volume bigint,"
            " kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint")
PROVIDER = ("symbol string, interval string, event_time timestamp, open double, high double, low double, close double, volume bigint,"
            " as_of date, file_path string, line_no int")


def utc(day, hour, minute, second=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute, second, tzinfo=NEW_YORK).astimezone(dt.timezone.utc).replace(tzinfo=None)


def bar(time, value=1.0, symbol="AAA", offset=0, volume=1):
    return (symbol, time, value, value + 1, value - 1, value, volume, dt.datetime(2026, 1, 1), 0, offset)


# the last session before and the first after the clocks go forward, and back
@pytest.mark.parametrize("day", [dt.date(2026, 3, 6), dt.date(2026, 3, 9), dt.date(2026, 10, 30), dt.date(2026, 11, 2)])
def test_sessions_keep_new_york_hours(spark, day):
    rows = [bar(utc(day, 9, 25), 100.0), bar(utc(day, 9, 30), 3.0), bar(utc(day, 12, 0), 9.0, " aaa ", 2), bar(utc(day, 12, 0), 50.0, "AAA", 3),
            bar(utc(day, 15, 55), 4.0), bar(utc(day, 16, 0), 100.0), bar(utc(day, 13, 0), float("nan")), bar(utc(day, 13, 5), float("inf"))]
    own = [("AAA", "1d", utc(day, 0, 0), 1.0, 2.0, 3.0, 4.0, v, day, path, line) for v, path, line in ((1, "a", 9), (2, "b", 2), (3, "b", 1))]
    own += [("AAA", "5m", utc(day, 0, 0), 1.0, 2.0, 3.0, 4.0, 9, day, "z", 1), ("AAA", "1d", None, 1.0, 2.0, 3.0, 4.0, 9, day, "z", 1)]
    streamed, provider = spark.createDataFrame(rows, STREAMED), spark.createDataFrame(own, PROVIDER)
    assert [tuple(r) for r in sessions.session_bars(streamed, provider).collect()] == [
        ("AAA", day, 3, 3.0, 10.0, 2.0, 4.0, 3, 1.0, 2.0, 3.0, 4.0, 2)]
    symbols = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    at = lambda hour, minute: utc(day, hour, minute)
    assert sorted(tuple(r) for r in sessions.missing_bar_runs(streamed, provider, symbols).collect()) == [
        ("AAA", day, at(9, 35), at(11, 55), 29), ("AAA", day, at(12, 5), at(12, 55), 11), ("AAA", day, at(13, 10), at(15, 50), 33),
        ("BBB", day, at(9, 30), at(15, 55), 78)]


def test_bars_off_the_grid_fill_no_gap_and_dates_end_with_the_stream(spark):
    monday, tuesday = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    streamed = spark.createDataFrame([bar(utc(monday, 9, 30, 1)), bar(utc(monday, 9, 33)), bar(utc(monday, 20, 0))], STREAMED)
    days = [monday - dt.timedelta(3), monday, tuesday]
    provider = spark.createDataFrame([("X", "1d", utc(d, 0, 0), *[1.0] * 4, 1, d, "a", 1) for d in days], PROVIDER)
    got = sessions.missing_bar_runs(streamed, provider, spark.createDataFrame([("AAA",)], "symbol string")).collect()
    assert [(r["trade_date"], r["bars"]) for r in got] == [(monday, 78)]
    assert sessions.missing_bar_runs(streamed.limit(0), provider, spark.createDataFrame([("AAA",)], "symbol string")).collect() == []


def test_returns_use_adjusted_closes_and_the_last_bar_of_a_day(spark):
    day = lambda n: dt.date(2026, 1, n)
    rows = [("A", day(1), 1, 10.0, 99.0), ("A", day(2), 1, 50.0, 99.0), ("A", day(2), 2, 11.0, 99.0), ("A", day(3), 1, None, 99.0),
            ("A", day(5), 1, 5.5, 99.0), ("B", day(1), 1, None, 4.0), ("B", day(2), 1, None, 5.0), ("C", day(2), 1, 1.0, 1.0)]
    bars = spark.createDataFrame([(s, d, dt.datetime(2026, 1, d.day, h), "id", a, c) for s, d, h, a, c in rows],
                                 "symbol string, trade_date date, event_time timestamp, event_id string, adjusted_close double, close double")
    found = returns.daily_returns(bars)
    assert {(r[0], r[1]): round(r[2], 9) for r in found.collect()} == {("A", day(2)): 0.1, ("A", day(5)): -0.5, ("B", day(2)): 0.25}
    universe = spark.createDataFrame([(" a", "Z"), ("A", "Tech"), ("A", None), ("b", None)], "symbol string, sector string")
    got = {(r["sector"], r["trade_date"]): (r["symbols"], round(r["mean_return"], 9), r["rising"]) for r in returns.sector_returns(found, universe).collect()}
    assert got == {("Tech", day(2)): (1, 0.1, 1), ("Tech", day(5)): (1, -0.5, 0), (None, day(2)): (1, 0.25, 1)}


def test_best_peers_equal_the_full_matrix(spark, monkeypatch):
    monkeypatch.setattr(returns, "BLOCK_SYMBOLS", 6)
    rng = np.random.default_rng(1)
    first, days, k, least = dt.date(2026, 1, 1), 50, 4, 12
    table = rng.normal(0, 0.02, (25, days)) + rng.normal(0, 0.02, (3, days))[rng.integers(0, 3, 25)]
    table[3] = table[4] * -2  # opposite
    table[5] = 0.1  # never changes
    table[6, 20:] = 1 / 3  # changes on few days
    table[rng.random(table.shape) < 0.3] = np.nan
    table[7, 10:] = np.nan  # too few days
    name = lambda i: f"S{i:02}"
    rows = [(name(i), first + dt.timedelta(d), float(table[i, d])) for i in range(25) for d in range(days) if not np.isnan(table[i, d])]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, day_return double")
    got = {(r["symbol"], r["rank"]): (r["peer"], round(r["correlation"], 8), r["days"]) for r in
           returns.correlated_symbols(df, first, first + dt.timedelta(days), k, least).collect()}
    want = {}
    for i in range(25):
        peers = []
        for j in set(range(25)) - {i}:
            both = ~np.isnan(table[i]) & ~np.isnan(table[j])
            a, b = table[i, both], table[j, both]
            if both.sum() >= least and np.ptp(a) and np.ptp(b):
                peers.append((-np.corrcoef(a, b)[0, 1], name(j), int(both.sum())))
        want |= {(name(i), rank): (peer, round(-c, 8), n) for rank, (c, peer, n) in enumerate(sorted(peers)[:k], 1)}
    assert got == want and not any(s in ("S05", "S07") for s, _ in got)


def test_closes_times_factors_are_the_adjusted_closes(spark):
    rng = random.Random(11)
    first, rows, want = dt.date(2026, 1, 1), [], {}
    for symbol, events in {"A": {5: 0.5, 6: 0.996, 30: 1.5, 40: 0.99}, "B": {}, "C": {20: 0.25}}.items():  # A is adjusted for an event after its last bar
        factor = 1.0
        for day in range(39, -1, -1):
            factor *= events.get(day + 1, 1.0)
            close = round(rng.uniform(20, 400), 2)
            rows.append((symbol, day, close, round(close * factor, 6)))
            if day + 1 in events:
                want[symbol, None if day == 39 else first + dt.timedelta(day + 1)] = (close, round(events[day + 1], 4), round(factor, 4))
    odd = [("D", 1, 5.0, None), ("D", 2, 0.0, 1.0), ("D", 3, 5.0, 5.0)]
    bars = spark.createDataFrame([(s, first + dt.timedelta(d), dt.datetime(2026, 1, 1), "id", a, c) for s, d, c, a in rows + odd],
                                 "symbol string, trade_date date, event_time timestamp, event_id string, adjusted_close double, close double")
    found = adjustments.adjustment_factors(bars).collect()
    assert {(r["symbol"], r["ex_date"]): (r["last_close"], round(r["factor"], 4), round(r["cumulative_factor"], 4)) for r in found} == want
    for symbol, day, close, adjusted in rows:
        later = [r for r in found if r["symbol"] == symbol and (r["ex_date"] or dt.date.max) > first + dt.timedelta(day)]
        following = min(later, key=lambda r: r["ex_date"] or dt.date.max, default=None)
        assert abs(close * (following["cumulative_factor"] if following else 1) - adjusted) < 1e-5 * adjusted
    assert adjustments.adjustment_factors(bars.limit(0)).collect() == []
