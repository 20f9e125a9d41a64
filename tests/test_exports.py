"""Provider export scanning and price rules on lines built here (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.timeparse import provider_time, provider_time_iso
from quotelake.operators import prices as ops
from quotelake.schemas import EXPORT_LINES
from quotelake.sources.exports import scan_price_exports, standardize_headers

INGESTED = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DAILY = "landing/prices/interval=1d/as_of=2026-06-30/"


def lines(spark, files):
    rows = [(path, i + 1, text) for path, body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, EXPORT_LINES)


def test_cells_follow_each_files_header(spark):
    df = lines(spark, {
        DAILY + "AAA.csv": ["Date,Open,High,Low,Close,Adj Close,Volume\r", "2026-06-29,1,2,0.5,1.5,1.4,100\r", ""],
        DAILY + "bbb.csv": ["symbol,date,adj_close,close,high,low,open,volume", "zzz,2026-06-29 00:00:00-04:00,,3,4,2,2.5,1200.9"],
    })
    out = {r["path_symbol"]: r for r in scan_price_exports(df).collect()}
    assert set(out) == {"AAA", "bbb"}
    a, b = out["AAA"], out["bbb"]
    assert (a["open_text"], a["adj_close_text"], a["volume_text"], a["time_text"]) == ("1", "1.4", "100", "2026-06-29")
    assert (b["open_text"], b["close_text"], b["adj_close_text"], b["volume_text"]) == ("2.5", "3", "", "1200.9")
    assert b["as_of"] == dt.date(2026, 6, 30) and b["interval"] == "1d"
    headers = {r["file_path"]: r for r in standardize_headers(df).collect()}
    assert headers[DAILY + "AAA.csv"]["columns"] == ["date", "open", "high", "low", "close", "adj_close", "volume"]
    assert headers[DAILY + "AAA.csv"]["data_lines"] == 1
    assert headers[DAILY + "bbb.csv"]["has_symbol_column"] is True


def test_exchange_localization_edges(spark):
    texts = ["2026-03-08 02:30:00", "2026-11-01 01:30:00", "2026-06-29", "2026-06-29 09:30:00-04:00",
             "2026-01-05 09:30:00", "2026-02-30", "29/06/2026", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        provider_time(F.col("t")).alias("p"), provider_time_iso(F.col("t")).alias("iso")).collect()
    times = [r["p"]["event_time"] for r in rows]
    assert times[0] is None and rows[0]["p"]["time_error"]          # skipped by the spring change
    assert times[1] is None and rows[1]["p"]["time_error"]          # repeated by the autumn change
    assert times[2] == dt.datetime(2026, 6, 29, 4, 0)
    assert times[3] == dt.datetime(2026, 6, 29, 13, 30) and rows[3]["p"]["zoned"]
    assert times[4] == dt.datetime(2026, 1, 5, 14, 30)
    assert times[5] is None and times[6] is None and times[7] is None
    assert rows[2]["iso"] == "2026-06-29T00:00:00-04:00" and rows[4]["iso"] == "2026-01-05T09:30:00-05:00"


def test_numbers_and_contract(spark):
    df = lines(spark, {DAILY + " aaa .csv": [
        "Date,Open,High,Low,Close,Adj Close,Volume",
        "2026-06-29,1,2,0.5,1.5,,1200.9",
        "2026-06-29,nan,2,0.5,1.5,-1,-3",
        "2026-06-29,3,2,0.5,1.5,inf,10",
        "2026-02-30,0,2,0.5,1.5,1,10",
    ]})
    bars = ops.price_contract(ops.normalize_prices(scan_price_exports(df), INGESTED)).orderBy("line_no").collect()
    assert bars[0]["symbol"] == "AAA" and bars[0]["volume"] == 1200 and bars[0]["adjusted_close"] is None
    assert bars[0]["violations"] == []
    assert bars[1]["open"] is None and bars[1]["violations"] == ["MISSING_FIELD", "INVALID_ADJUSTED_CLOSE", "NEGATIVE_VOLUME"]
    assert bars[2]["violations"] == ["INVALID_ADJUSTED_CLOSE", "INVALID_OHLC"]
    assert bars[3]["event_id"] is None
    assert bars[3]["violations"] == ["INVALID_TIME", "NON_POSITIVE_PRICE", "INVALID_OHLC"]


def test_window_latest_and_retime(spark):
    intraday = "landing/prices/interval=5m/as_of=2026-06-30/AAA.csv"
    older = "landing/prices/interval=5m/as_of=2026-05-29/AAA.csv"
    df = lines(spark, {
        DAILY + "AAA.csv": ["Date,Open,High,Low,Close,Volume", "2025-06-30,1,2,0.5,1.5,1", "2025-06-29,1,2,0.5,1.5,1",
                            "2026-06-30,1,2,0.5,1.5,1", "2026-06-30 23:30:00-04:00,1,2,0.5,1.5,1"],
        intraday: ["Datetime,Open,High,Low,Close,Volume"] + [f"2026-06-30 15:{m:02d}:00-04:00,1,2,0.5,1.5,1" for m in (40, 45, 50, 55)],
        older: ["Datetime,Open,High,Low,Close,Volume", "2026-05-29 15:55:00-04:00,1,2,0.5,1.5,1"],
    })
    bars = ops.normalize_prices(scan_price_exports(df), INGESTED)
    window = ops.trailing_price_window(bars, "2026-06-30")
    assert sorted(r["line_no"] for r in window.collect()) == [2, 4, 5]
    latest = ops.latest_bars(bars, 3).orderBy("rank").collect()
    assert [r["line_no"] for r in latest] == [5, 4, 3] and {r["file_path"] for r in latest} == {intraday}
    base = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    replay = ops.retime_history(window, 2, base).orderBy("seq").collect()
    assert [r["seq"] for r in replay] == list(range(6))
    assert replay[5]["event_time"] == dt.datetime(2026, 7, 1, 12, 25)
    assert len({r["event_id"] for r in replay}) == 6
