"""Economic observations: typing, identity, the contract and point-in-time selection.

An observation is known during a vintage ``[realtime_start, realtime_end]``; a revision is a
new vintage with a new id. Reading "as known on a date" keeps the vintages whose range
contains that date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.identity import observation_id
from quotelake.functions.rules import Rule, all_matches
from quotelake.functions.text import DECIMAL_PATTERN, clean_identifier
from quotelake.schemas import SERIES_OBSERVATION

PROVIDER_SOURCE = "fred"
MISSING_MARKER = "."
LOOKBACK_DAYS = 365
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

OBSERVATION_OUTPUT = [
    "doc_path", "series_key", "position", "series_id", "observation_date", "value", "value_error",
    "realtime_start", "realtime_end", "source", "ingested_at", "observation_id",
]


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` date; any other or impossible text is null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def normalize_observations(payload_rows: DataFrame, ingested_at: dt.datetime | Column) -> DataFrame:
    """Type observation entries; nothing is dropped or deduplicated.

    ``.`` is the provider's missing value and becomes null; any other text that is not a
    decimal also becomes null but is flagged in ``value_error``. Keeps ``value_text`` and
    ``fetched_at`` for reports and tie-breaks.
    """
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    series_id = clean_identifier(F.col("series_key"))
    obs_date = strict_date(F.col("date"))
    start, end = strict_date(F.col("realtime_start")), strict_date(F.col("realtime_end"))
    text = F.col("value")
    is_decimal = F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
    is_marker = F.coalesce(text == MISSING_MARKER, F.lit(False))
    source = F.lit(PROVIDER_SOURCE)
    return payload_rows.select(
        "doc_path",
        "series_key",
        "position",
        series_id.alias("series_id"),
        obs_date.alias("observation_date"),
        F.when(is_decimal, text.try_cast("double")).alias("value"),
        (~is_decimal & ~is_marker).alias("value_error"),
        start.alias("realtime_start"),
        end.alias("realtime_end"),
        source.alias("source"),
        stamp.alias("ingested_at"),
        observation_id(source, series_id, obs_date, start, end).alias("observation_id"),
        text.alias("value_text"),
        "fetched_at",
    )


def observation_rules() -> list[Rule]:
    """Every batch rule for an observation, in reporting order."""
    key_length = F.length(F.col("series_key"))
    start, end = F.col("realtime_start"), F.col("realtime_end")
    return [
        ("INVALID_SERIES_ID", key_length.isNull() | (key_length < 1) | (key_length > 50)),
        ("INVALID_DATE", F.col("observation_date").isNull()),
        ("INVALID_REALTIME", start.isNull() | end.isNull()),
        ("REVERSED_REALTIME", start.isNotNull() & end.isNotNull() & (end < start)),
        ("INVALID_VALUE", F.col("value_error")),
    ]


def observation_contract(observations: DataFrame) -> DataFrame:
    """Adds ``violations``: every observation rule a row breaks; empty when valid."""
    return observations.withColumn("violations", all_matches(observation_rules()))


def known_on(as_of: Column) -> Column:
    """The row's vintage contains ``as_of`` (both ends included)."""
    return (F.col("realtime_start") <= as_of) & (as_of <= F.col("realtime_end"))


def elements_as_of(elements: Column, as_of: str, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """The observation elements (text fields) that ``observations_as_of`` selects, in order; an empty array if none."""
    day = F.to_date(F.lit(as_of))
    known = F.filter(elements, lambda o: strict_date(o["date"]).between(F.date_sub(day, lookback_days), day)
                     & (strict_date(o["realtime_start"]) <= day) & (day <= strict_date(o["realtime_end"])))
    return F.coalesce(known, F.slice(F.array(F.struct(*[F.lit("").alias(f.name) for f in SERIES_OBSERVATION.fields])), 1, 0))


def observations_as_of(observations: DataFrame, as_of: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Observations of the trailing window as they were known on ``as_of``; repeats kept."""
    day = F.to_date(F.lit(as_of))
    return observations.filter(
        F.col("observation_date").between(F.date_sub(day, lookback_days), day) & known_on(day)
    )


def known_on_dates(observations: DataFrame, as_of_dates: Sequence[str | dt.date], lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """``observations_as_of`` for many dates at once: one row, with its ``as_of``, for every date that selects it.

    The dates are a parameter list, so each row tests them as a literal array; there is no join.
    """
    dates = F.array(*[F.to_date(F.lit(d)) for d in as_of_dates])
    qualifying = F.filter(dates, lambda d: F.col("observation_date").between(F.date_sub(d, lookback_days), d) & known_on(d))
    return observations.select("*", F.explode(qualifying).alias("as_of"))


def observations_as_of_dates(observations: DataFrame, as_of_dates: Sequence[str],
                             lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per as-of date and series: distinct observations known then, missing ones, last date."""
    return (
        known_on_dates(observations.select("series_id", "observation_id", "value", "observation_date", "realtime_start", "realtime_end"),
                       as_of_dates, lookback_days)
        .groupBy("as_of", "series_id")
        .agg(
            F.count_distinct("observation_id").alias("observations"),
            F.count_distinct(F.when(F.col("value").isNull(), F.col("observation_id"))).alias("missing_values"),
            F.max("observation_date").alias("last_date"),
        )
    )


def latest_observations(observations: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    """The newest ``n`` observations per series as known on ``as_of``, rank 1 newest.

    Entries sharing an id collapse to one (latest fetch, then greatest path, then lowest
    position) in a per-id aggregate before the per-series ranking.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    day = F.to_date(F.lit(as_of))
    known = observations.filter(known_on(day) & (F.col("observation_date") <= day))
    preference = F.struct(F.col("fetched_at"), F.col("doc_path"), (-F.col("position")).alias("p"))
    picked = known.groupBy("observation_id").agg(
        F.max_by(F.struct("series_id", "observation_date", "value", "realtime_start"), preference).alias("o")
    ).select("observation_id", "o.*")
    w = Window.partitionBy("series_id").orderBy(F.col("observation_date").desc(), F.col("observation_id"))
    return picked.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "series_id", "rank", "observation_date", "value", "realtime_start", "observation_id"
    )


def observation_revisions(valid_observations: DataFrame) -> DataFrame:
    """Per series and date: vintages, first print, latest value and whether it changed.

    The first print is the vintage with the earliest start, the latest value the one with
    the latest start; among repeated entries of one vintage the later fetch wins.
    """
    fetched = F.unix_micros("fetched_at")
    first = F.min(F.struct(F.col("realtime_start"), (-fetched).alias("f"), F.col("value")))
    latest = F.max(F.struct(F.col("realtime_start"), fetched.alias("f"), F.col("value")))
    per_vintage = valid_observations.groupBy("series_id", "observation_date").agg(
        F.count_distinct(F.struct("realtime_start", "realtime_end")).alias("vintages"),
        F.min("realtime_start").alias("first_known"),
        first["value"].alias("first_value"),
        latest["value"].alias("latest_value"),
    )
    return per_vintage.withColumn("revised", ~F.col("first_value").eqNullSafe(F.col("latest_value")))


def series_metadata(entries: DataFrame) -> DataFrame:
    """One row per cleaned series id with the metadata of its most recent document."""
    m = F.col("metadata")
    fields = F.struct(
        m["title"].alias("title"),
        m["frequency"].alias("frequency"),
        m["frequency_short"].alias("frequency_short"),
        m["units"].alias("units"),
        m["units_short"].alias("units_short"),
        m["seasonal_adjustment_short"].alias("seasonal_adjustment_short"),
        m["last_updated"].alias("last_updated"),
        F.trim(m["popularity"]).try_cast("bigint").alias("popularity"),
        F.length(m["notes"]).alias("notes_chars"),
    )
    preference = F.struct("fetched_at", "doc_path", "series_key")
    return (
        entries.select(clean_identifier(F.col("series_key")).alias("series_id"), fields.alias("m"), preference.alias("p"))
        .groupBy("series_id")
        .agg(F.max_by("m", "p").alias("m"))
        .select("series_id", "m.*")
    )


def profile_series(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per series: entries, missing markers, invalid values and distinct vintages."""
    complete = (F.col("observation_date").isNotNull() & F.col("realtime_start").isNotNull()
                & F.col("realtime_end").isNotNull())
    counts = observations.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(F.col("value_text") == MISSING_MARKER, F.lit(False))).alias("missing_markers"),
        F.count_if(F.col("value_error")).alias("invalid_values"),
        F.count_distinct(F.when(complete, F.struct("observation_date", "realtime_start", "realtime_end"))).alias("vintages"),
    )
    return counts.join(metadata.select("series_id", "title", "frequency_short"), "series_id", "left").select(
        "series_id", "title", "frequency_short", "entries", "missing_markers", "invalid_values", "vintages"
    )
