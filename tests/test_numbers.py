"""Number text of providers."""

from quotelake.functions.text import text_to_double, text_to_truncated_long


def test_volumes_are_truncated_and_junk_is_null(spark):
    cases = {"1200.9999999": 1200, "-1.9": -1, "12d": None, "1.5f": None, "0x1p3": None, "": None, "nan": None, "1e3": 1000,
             "9007199254740993": 9007199254740993, ".5": 0, " 7 ": 7}
    rows = spark.createDataFrame(list(cases.items()), "t string, want long")
    assert [r["got"] for r in rows.select(text_to_truncated_long(rows["t"]).alias("got")).collect()] == list(cases.values())


def test_prices_reject_java_number_suffixes(spark):
    rows = spark.createDataFrame([("12d",), ("1.5",), ("nan",), ("2.",), ("1,5",)], "t string")
    assert [r["got"] for r in rows.select(text_to_double(rows["t"]).alias("got")).collect()] == [None, 1.5, None, 2.0, None]
