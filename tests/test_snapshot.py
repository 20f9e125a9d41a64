"""The daily snapshot job on a small set of landed tables built here (made up for the tests)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators.digest import digest
from quotelake.plans import snapshot as snap
from quotelake.schemas import EXPORT_LINES, SERIES_DOCUMENTS, SERIES_UNIVERSE, SYMBOL_UNIVERSE

AS_OF = "2026-06-30"


def land(spark, root, close="1.5", with_missing_symbol=False):
    path = "landing/prices/interval=1d/as_of=2026-06-30/"
    export = [(path + "AAA.csv", 1, "Date,Open,High,Low,Close,Volume"),
              (path + "AAA.csv", 2, f"2026-06-29,1,2,0.5,{close},10"),
              (path + "AAA.csv", 3, "2026-06-30,1,2,0.5,1.5,10"),
              (path + "bbb.csv", 1, "Datetime,Open,High,Low,Close,Adj Close,Volume"),
              (path + "bbb.csv", 2, "2026-06-29 00:00:00-04:00,5,6,4,5,4.9,20")]
    doc = {"GDP": {"metadata": {"title": "G"}, "observations": [
        {"date": "2026-06-01", "value": ".", "realtime_start": "2026-06-10", "realtime_end": "9999-12-31"},
        {"date": "2026-05-01", "value": "2.25", "realtime_start": "2026-06-10", "realtime_end": "9999-12-31"}]}}
    symbols = [(" aaa", "X"), ("BBB", None), ("BBB", None)] + ([("ZZZ", None)] if with_missing_symbol else [])
    tables = {
        "export_lines": spark.createDataFrame(export, EXPORT_LINES),
        "series_documents": spark.createDataFrame([("d.json", dt.datetime(2026, 6, 30), json.dumps(doc))], SERIES_DOCUMENTS),
        "symbol_universe": spark.createDataFrame(symbols, SYMBOL_UNIVERSE),
        "series_universe": spark.createDataFrame([("gdp\t", "growth")], SERIES_UNIVERSE),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def statuses(df):
    return {r["dataset"]: (r["rows"], r["status"]) for r in df.collect()}


def test_digest_ignores_order_and_counts_repeats(spark):
    rows = [(1, "a"), (2, "b"), (3, "c")]
    df = spark.createDataFrame(rows, "k int, v string")
    d1 = digest(df, ["k", "v"]).first()["digest"]
    d2 = digest(df.repartition(3).orderBy(F.desc("k")), ["k", "v"]).first()["digest"]
    d3 = digest(df.union(df.limit(1)), ["k", "v"]).first()["digest"]
    d4 = digest(spark.createDataFrame(rows[:2] + [(3, "d")], "k int, v string"), ["k", "v"]).first()["digest"]
    assert d1 == d2 and len({d1, d3, d4}) == 3 and len(d1) == 64


def test_scoped_rows_are_listed_by_kind(spark, scratch):
    tables = land(spark, os.path.join(scratch, "tables"))
    extra = "landing/prices/interval=1d/as_of=2026-06-30/OTHER.csv"  # not configured
    spark.createDataFrame([(extra, 1, "Date,Close"), (extra, 2, "2026-06-29,1")], EXPORT_LINES).write.mode("append").parquet(
        os.path.join(tables, "export_lines.parquet"))
    folder = "landing/prices/interval=1d/as_of=2026-06-30/"
    got = sorted((r["kind"], r["source_ref"], r["line"], r["entity"]) for r in snap.scope_to_universe(spark, tables, AS_OF).collect())
    positions = [line for kind, _, line, _ in got if kind == "observation"]
    assert got == [("observation", "d.json#GDP", p, "GDP") for p in positions] + [
        ("price", folder + "AAA.csv", 2, "AAA"), ("price", folder + "AAA.csv", 3, "AAA"), ("price", folder + "bbb.csv", 2, "BBB")]
    assert len(positions) == 2


def test_stored_inputs_read_the_exports_once(spark, scratch, monkeypatch):
    land(spark, scratch)
    from_exports, written_once = [], snap.written_once

    def recorded(rows, *args):
        from_exports.append(any("export_lines" in path for path in rows.inputFiles()))
        return written_once(rows, *args)

    monkeypatch.setattr(snap, "written_once", recorded)
    stored = snap.inputs_of_dates(spark, scratch, [AS_OF], store_rows=True)
    assert from_exports.count(True) == 1
    assert stored.prices.count() == stored.raw_prices.count() == 3
