import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.identity import iso_utc_text, observation_id, price_event_id


def test_price_event_id_known_answer(spark):
    row = spark.createDataFrame(
        [("yfinance", "AAPL", "5m", dt.datetime(2026, 9, 22, 20, 0, tzinfo=dt.timezone.utc))],
        "source string, symbol string, interval string, t timestamp",
    ).select(price_event_id(F.col("source"), F.col("symbol"), F.col("interval"), F.col("t")).alias("id")).first()
    assert row["id"] == "9c4cfc7bb653f004bd1983b6834e62111105bfe6f21845bf91b34772e8efc17c"


def test_observation_id_known_answer(spark):
    row = spark.createDataFrame(
        [("fred", "DGS10", dt.date(2026, 9, 22), dt.date(2026, 9, 23), dt.date(2026, 9, 23))],
        "source string, s string, d date, a date, b date",
    ).select(observation_id(*[F.col(c) for c in ("source", "s", "d", "a", "b")]).alias("id")).first()
    assert row["id"] == "eaf32b34df6860e53b13342944f9e0ab19926dad9c94081c69101c93cabbfa44"


def test_iso_text_keeps_micros_only_when_present(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 1, 2, 3, 4, 5, 120, tzinfo=dt.timezone.utc),)], "t timestamp",
    ).select(iso_utc_text(F.col("t")).alias("s")).collect()
    assert [r["s"] for r in rows] == ["2026-01-02T03:04:05+00:00", "2026-01-02T03:04:05.000120+00:00"]


def test_null_part_gives_null_id(spark):
    row = spark.createDataFrame([("yfinance", None, "5m", None)], "a string, b string, c string, t timestamp").select(
        price_event_id(F.col("a"), F.col("b"), F.col("c"), F.col("t")).alias("id")).first()
    assert row["id"] is None
