"""Series documents and point-in-time selection on documents built here (made up for the tests)."""

import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F

from quotelake.operators import observations as ops
from quotelake.operators.vintages import vintage_conflicts
from quotelake.schemas import SERIES_DOCUMENTS
from quotelake.sources.series import scan_series_payloads, series_entries

INGESTED = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def obs(date, value, start, end):
    return {"date": date, "value": value, "realtime_start": start, "realtime_end": end}


def documents(spark):
    doc_a = {
        " gdp ": {"metadata": {"title": "Old", "frequency_short": "M", "popularity": 5, "notes": "abc"},
                  "observations": [obs("2026-05-01", "1.5", "2026-05-10", "2026-05-31"),
                                   obs("2026-05-01", "1.7", "2026-06-01", "9999-12-31"),
                                   obs("2026-06-01", ".", "2026-06-10", "9999-12-31"),
                                   obs("2026-06-31", "n/a", "2026-06-10", "2026-06-01")]},
    }
    doc_b = {"GDP": {"metadata": {"title": "New", "frequency_short": "M"},
                     "observations": [obs("2026-05-01", "1.7", "2026-06-01", "9999-12-31")]}}
    rows = [("a.json", dt.datetime(2026, 6, 20), json.dumps(doc_a, indent=2)),
            ("b.json", dt.datetime(2026, 6, 25), json.dumps(doc_b)),
            ("c.json", dt.datetime(2026, 6, 26), json.dumps(doc_b)[:-3])]
    return spark.createDataFrame(rows, SERIES_DOCUMENTS)


def test_point_in_time_and_revisions(spark):
    normalized = ops.normalize_observations(scan_series_payloads(documents(spark)), INGESTED)
    may = ops.observations_as_of(normalized, "2026-05-20").collect()
    assert [(r["value"], r["realtime_start"]) for r in may] == [(1.5, dt.date(2026, 5, 10))]
    june = ops.observations_as_of(normalized, "2026-06-30")
    assert june.count() == 3
    many = {r["as_of"]: r for r in ops.observations_as_of_dates(normalized, ["2026-05-20", "2026-06-30"]).collect()}
    assert many[dt.date(2026, 6, 30)]["observations"] == 2 and many[dt.date(2026, 6, 30)]["missing_values"] == 1
    latest = ops.latest_observations(normalized, "2026-06-30", 10).collect()
    assert [r["rank"] for r in latest] == [1, 2] and latest[0]["observation_date"] == dt.date(2026, 6, 1)
    valid = ops.observation_contract(normalized).filter(F.size("violations") == 0)
    rev = {r["observation_date"]: r for r in ops.observation_revisions(valid).collect()}
    may_rev = rev[dt.date(2026, 5, 1)]
    assert (may_rev["vintages"], may_rev["first_value"], may_rev["latest_value"], may_rev["revised"]) == (2, 1.5, 1.7, True)


def test_metadata_from_latest_document(spark):
    meta = {r["series_id"]: r for r in ops.series_metadata(series_entries(documents(spark))).collect()}
    assert meta["GDP"]["title"] == "New" and meta["GDP"]["popularity"] is None


def test_vintage_conflicts_equal_a_count_of_every_day(spark):
    rng = random.Random(3)
    day = lambda n: dt.date(9999, 12, 31) if n >= 60 else dt.date(2026, 1, 1) + dt.timedelta(n)
    spans = {(s, d): {(a, min(60, a + rng.choice([0, 4, 9, 60]))) for a in rng.sample(range(50), rng.randrange(1, 6))} for s in "AB" for d in range(25)}
    spans["C", 0] = {(0, 9), (10, 19), (20, 60)}  # without conflict
    spans["C", 1] = {(0, 9), (5, 14), (10, 60)}  # one vintage takes over from another within an overlap
    rows = [(s, day(d), day(a), day(b)) for (s, d), own in spans.items() for a, b in own]
    want = set()
    for (s, d), own in spans.items():
        current = [sum(a <= n <= b for a, b in own) for n in range(min(own)[0], max(b for _, b in own) + 1)]
        n = min(own)[0]
        for vintages, stretch in itertools.groupby(current):
            length = len(list(stretch))
            if vintages != 1:
                want.add((s, day(d), "overlap" if vintages else "gap", day(n), day(n + length - 1), vintages))
            n += length
    df = spark.createDataFrame(rows + rows[:30], "series_id string, observation_date date, realtime_start date, realtime_end date")
    got = [tuple(r) for r in vintage_conflicts(df).collect()]
    assert sorted(got) == sorted(want) and {"overlap", "gap"} == {g[2] for g in got}
    assert ("C", day(1), "overlap", day(5), day(14), 2) in want and not any(g[:2] == ("C", day(0)) for g in got)
    assert vintage_conflicts(df.limit(0)).collect() == []
