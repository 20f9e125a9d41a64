"""Reports over messages, exports and series, row by row, on data made up for the tests."""

import datetime as dt
import json

import pytest

from quotelake.operators import message_reports as reports
from quotelake.operators import messages as ops
from quotelake.operators import observations as obs_ops
from quotelake.operators import prices as price_ops
from quotelake.operators.scope import series_scope_report
from quotelake.plans import stream
from quotelake.schemas import  EXPORT_LINES, SERIES_DOCUMENTS
from quotelake.sources.exports import scan_price_exports
from quotelake.sources.series import scan_series_payloads, series_entries
from tests.test_messages import bar, envelopes

DAY = dt.date(2026, 3, 2)
ROWS = [
    ("AAA", bar(), 0, 0, 0), ("AAA", bar(close=10.75), 0, 1, 60),
    ("AAA", bar(event_id="id-2", event_time="2026-03-02T15:05:00Z"), 1, 0, 600),
    ("AAA", bar(event_id="id-3", event_time="2026-03-02T16:00:00Z"), 0, 2, 7200),
    ("BBB", bar(), 1, 1, 0), (None, "x", 1, 2, 0), ("C", "x", 1, 3, 0),
]


def tuples(df):
    return [tuple(r) for r in df.collect()]


def clock(hour, minute=0):
    return dt.datetime(2026, 3, 2, hour, minute)


@pytest.fixture(scope="module")
def accepted(spark):
    return ops.route_accepted(ops.classify(envelopes(spark, ROWS)))


def test_reports_on_both_sides_of_the_stream(spark):
    sent = envelopes(spark, ROWS)
    assert dict(tuples(reports.output_counts(sent))) == {"accepted": 3, "quarantine": 3}
    assert sorted(tuples(reports.rejection_reason_counts(sent))) == [("KEY_SYMBOL_MISMATCH", 1, 1, 1), ("MALFORMED_JSON", 1, 2, 1)]
    rejected = ops.route_quarantine(ops.classify(sent))
    assert tuples(reports.list_quarantine(rejected, 2)) == [("KEY_SYMBOL_MISMATCH", "BBB", bar(), 1, 1), ("MALFORMED_JSON", None, "x", 1, 2)]


def test_reports_on_accepted_bars(accepted):
    kept = ops.dedup_events(accepted)
    assert tuples(reports.list_accepted(kept, 2)) == [(1, "id-1", "AAA", clock(15), 0, 0), (2, "id-2", "AAA", clock(15, 5), 1, 0)]
    assert tuples(reports.bar_coverage(kept)) == [("AAA", DAY, 3, clock(15), clock(16))]
    assert tuples(reports.approx_distinct_bars(accepted)) == [(DAY, 3, 4)]
    assert tuples(reports.arrival_delay_quantiles(accepted)) == [("AAA", 4, 60.0, 3600.0, 3600.0, 0.25)]


def test_only_ids_that_differ_from_the_bar_are_reported(spark, accepted):
    found = reports.message_id_mismatch(accepted).collect()
    assert len(found) == 4 and {r["sent_id"] for r in found} == {"id-1", "id-2", "id-3"}
    right = next(r["expected_id"] for r in found if r["sent_id"] == "id-1")
    again = envelopes(spark, [("AAA", bar(event_id=right), 0, 0, 0), ("AAA", bar(event_id=right.upper()), 0, 1, 0)])
    assert [r["sent_id"] for r in reports.message_id_mismatch(ops.route_accepted(ops.classify(again))).collect()] == [right.upper()]


@pytest.fixture(scope="module")
def scanned(spark):
    header, same = "Date,Open,High,Low,Close,Adj Close,Volume", "2026-05-28,1,2,0.5,1.5,1.5,10"
    files = {"2026-05-29": [header, "2026-05-27,1,2,0.5,1.5,1.4,10", same],
             "2026-06-30": [header, "2026-05-27,1,2,0.5,1.5,1.3,10", same, "soon,1,nan,,1.5,1.5,x"]}
    return scan_price_exports(spark.createDataFrame(
        [(f"landing/prices/interval=1d/as_of={day}/aaa.csv", n, line) for day, lines in files.items() for n, line in enumerate(lines, 1)], EXPORT_LINES))


def test_exports_are_profiled_compared_and_kept_as_received(scanned):
    bars = price_ops.normalize_prices(scanned, dt.datetime(2026, 7, 1))
    profile = {r["column_name"]: r for r in price_ops.profile_prices(bars).collect()}
    assert {c: r["missing"] for c, r in profile.items() if r["missing"]} == {"event_time": 1, "high": 1, "low": 1, "volume": 1}
    assert {r["rows"] for r in profile.values()} == {5} and (profile["volume"]["data_type"], profile["open"]["data_type"]) == ("bigint", "double")
    restated = price_ops.export_restatements(bars).collect()
    assert [(r["symbol"], r["event_time"], r["downloads"], r["versions"], r["min_adjusted_close"], r["max_adjusted_close"]) for r in restated] == [
        ("AAA", dt.datetime(2026, 5, 27, 4), 2, 2, 1.3, 1.4)]
    received = [r for r in tuples(price_ops.union_sources(scanned)) if "06-30" in r[0]]
    assert sorted(r[1:] for r in received) == [
        (2, "AAA", "1d", "2026-05-27T00:00:00-04:00", "1", "2", "0.5", "1.5", "1.3", "10"),
        (3, "AAA", "1d", "2026-05-28T00:00:00-04:00", "1", "2", "0.5", "1.5", "1.5", "10"),
        (4, "AAA", "1d", None, "1", "nan", "", "1.5", "1.5", "x")]


def test_restatements_compute_ids_only_for_restated_bars(spark):
    header = "Date,Open,High,Low,Close,Adj Close,Volume"
    files = {"05-29": ["2026-05-26,1,2,0.5,nan,,10", "2026-05-27,1,2,0.5,1.5,1.4,10", "2026-05-28,1,2,0.5,1.5,,10", "soon,1,2,0.5,1.5,1.4,10"],
             "06-30": ["2026-05-26,1,2,0.5,nan,,10", "2026-05-27,1,2,0.5,1.5,1.4,10", "2026-05-27,1,2,0.5,1.5,nan,10", "2026-05-28,1,2,0.5,1.5,1.5,10",
                       "2026-05-29,1,2,0.5,1.5,1.5,10", "2026-05-29,1,2,0.5,1.6,1.5,10", "soon,1,2,0.5,1.5,1.5,10"]}
    bars = price_ops.normalize_prices(scan_price_exports(spark.createDataFrame(
        [(f"interval=1d/as_of=2026-{day}/aaa.csv", n, line) for day, lines in files.items() for n, line in enumerate([header, *lines, *lines], 1)],
        EXPORT_LINES)), dt.datetime(2026, 7, 1))
    ids = {r["event_time"].day: r["event_id"] for r in bars.filter("event_id is not null").collect()}
    restated = price_ops.export_restatements(bars)
    assert {r["event_id"]: (r["downloads"], r["versions"], r["min_adjusted_close"]) for r in restated.collect()} == {ids[27]: (2, 2, 1.4), ids[28]: (2, 2, 1.5)}
    above, _, below = restated._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate")
    assert "sha2" in above and "sha2" not in below


def test_series_profile_and_scope(spark):
    def entry(date, value):
        return {"date": date, "value": value, "realtime_start": "2026-06-10", "realtime_end": "9999-12-31"}

    rows = [entry("2026-05-01", "1"), entry("2026-05-01", "1"), entry("2026-04-01", "."), entry("2026-03-01", "n/a"), entry("2026-02-30", "2")]
    body = json.dumps({"gdp ": {"metadata": {"title": "Growth", "frequency_short": "M"}, "observations": rows}})
    documents = spark.createDataFrame([("d.json", dt.datetime(2026, 6, 30), body)], SERIES_DOCUMENTS)
    observations = obs_ops.normalize_observations(scan_series_payloads(documents), dt.datetime(2026, 7, 1))
    assert tuples(obs_ops.profile_series(observations, obs_ops.series_metadata(series_entries(documents)))) == [("GDP", "Growth", "M", 5, 1, 1, 3)]

    def ids(column, *values):
        return spark.createDataFrame([(v,) for v in values], f"{column} string")

    report = series_scope_report(ids("symbol", "aaa", " AAA", "BBB"), ids("series_id", "GDP", "CPI"), ids("id", "AAA", "ZZZ"),
                                 ids("id", "GDP", "M2"), ids("id", "GDP"))
    assert sorted(tuples(report)) == [("series", "CPI", True, 1, False), ("series", "GDP", True, 1, True), ("series", "M2", False, 0, False),
                                      ("symbol", "AAA", True, 2, True), ("symbol", "BBB", True, 1, False)]


def test_stream_jobs_over_a_landed_table(spark, scratch):
    sent = envelopes(spark, ROWS + ROWS[-1:])
    sent.write.parquet(f"{scratch}/price_messages.parquet")
    assert sorted(tuples(stream.file_envelope_stream(spark, scratch)), key=str) == sorted(tuples(sent), key=str)
    outputs = stream.scan_stream_outputs(spark, scratch).collect()
    assert sorted(r["event_id"] for r in outputs if r["side"] == "accepted") == ["id-1", "id-2", "id-3"]
    assert sorted((r["rejection_reason"], r["kafka_offset"]) for r in outputs if r["side"] == "quarantine") == [
        ("KEY_SYMBOL_MISMATCH", 1), ("MALFORMED_JSON", 2), ("MALFORMED_JSON", 3), ("MALFORMED_JSON", 3)]
