"""The publish gate and message set on exports made up for the tests."""

import json
import os

import pytest

from quotelake.plans import exports
from quotelake.schemas import EXPORT_LINES, SYMBOL_UNIVERSE

HEADER = "Datetime,Open,High,Low,Close,Volume"


def land(spark, root, files, symbols):
    rows = [(f"landing/prices/interval=5m/as_of={as_of}/{symbol}.csv", n, line)
            for (symbol, as_of), lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    spark.createDataFrame(rows, EXPORT_LINES).write.parquet(os.path.join(root, "export_lines.parquet"))
    spark.createDataFrame([(s, None) for s in symbols], SYMBOL_UNIVERSE).write.parquet(os.path.join(root, "symbol_universe.parquet"))
    return root


def bar(minute, high=2):
    return f"2026-06-30 10:{minute:02d}:00-04:00,1,{high},0.5,1.5,10"


def test_sends_the_latest_bars_of_configured_symbols_in_time_order(spark, scratch):
    tables = land(spark, scratch, {("AAA", "2026-06-30"): [bar(m) for m in (15, 0, 5, 10)], ("CCC", "2026-06-30"): [bar(0)]}, [" aaa"])
    rows = exports.publish_prices(spark, tables).collect()
    assert [r["message_key"] for r in rows] == ["AAA"] * 3
    bodies = [json.loads(r["value"]) for r in rows]
    assert [b["event_time"][11:16] for b in bodies] == ["14:05", "14:10", "14:15"]
    assert bodies[0]["close"] == 1.5 and bodies[0]["event_id"] == rows[0]["event_id"]
    report = exports.publish_prices_report(spark, tables).collect()
    assert [tuple(r) for r in report] == [("AAA", 3, 0, False, [])]


def test_blocks_on_every_missing_symbol_and_lists_them_all(spark, scratch):
    absent = [f"S{i:03d}" for i in range(150)]
    tables = land(spark, scratch, {("AAA", "2026-06-30"): [bar(0, high=0.1)]}, ["AAA", *absent])
    with pytest.raises(exports.PublishBlocked, match="invalid=1 symbols without intraday bars=150"):
        exports.publish_prices(spark, tables)
    report = {r["symbol"]: r for r in exports.publish_prices_report(spark, tables).collect()}
    assert sorted(s for s, r in report.items() if r["missing"]) == absent
    assert report["AAA"]["invalid"] == 1 and report["AAA"]["violations"]


def test_a_newest_file_without_bars_does_not_fall_back_to_an_older_one(spark, scratch):
    tables = land(spark, scratch, {("AAA", "2026-05-29"): [bar(0)], ("AAA", "2026-06-30"): []}, ["AAA"])
    assert exports.publish_prices_report(spark, tables).first()["missing"]
