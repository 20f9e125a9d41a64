"""Configured universes: scoping, coverage and the pre-write gate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import clean_identifier


def configured_ids(universe: DataFrame, column: str) -> DataFrame:
    """Distinct cleaned ids of a universe with how many entries clean to each; empties dropped."""
    cleaned = universe.select(clean_identifier(F.col(column)).alias("id")).filter(F.col("id") != "")
    return cleaned.groupBy("id").agg(F.count(F.lit(1)).alias("entries"))


def scope_rows(prices: DataFrame, observations: DataFrame, symbols: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price and observation rows whose cleaned symbol or series is configured.

    The universes are deduplicated before the semi join, so an entry listed twice never
    duplicates rows; input repeats are kept.
    """
    sym = configured_ids(symbols, "symbol").select(F.col("id").alias("symbol"))
    ser = configured_ids(series, "series_id").select(F.col("id").alias("series_id"))
    return prices.join(sym, "symbol", "left_semi"), observations.join(ser, "series_id", "left_semi")


def scope_listing(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Scoped rows of both kinds in one shape: kind, source reference, line, entity and id."""
    p = prices.select(
        F.lit("price").alias("kind"), F.col("file_path").alias("source_ref"),
        F.col("line_no").alias("line"), F.col("symbol").alias("entity"), F.col("event_id").alias("id"),
    )
    o = observations.select(
        F.lit("observation").alias("kind"),
        F.concat(F.col("doc_path"), F.lit("#"), F.col("series_key")).alias("source_ref"),
        F.col("position").alias("line"), F.col("series_id").alias("entity"),
        F.col("observation_id").alias("id"),
    )
    return p.unionByName(o)


def _each_date(dates: Sequence[dt.date]) -> Column:
    return F.explode(F.array(*map(F.lit, dates))).alias("as_of")


def missing_coverage(prices: DataFrame, observations: DataFrame, symbols: DataFrame, series: DataFrame,
                     dates: Sequence[dt.date]) -> DataFrame:
    """For each of ``dates``, configured symbols without window rows and configured series without known rows."""
    def absent(kind: str, universe: DataFrame, column: str, rows: DataFrame) -> DataFrame:
        have = rows.select("as_of", F.col(column).alias("id")).distinct()
        return (configured_ids(universe, column).select(_each_date(dates), "id").join(have, ["as_of", "id"], "left_anti")
                .select("as_of", F.lit(kind).alias("kind"), "id"))

    return absent("symbol", symbols, "symbol", prices).unionByName(absent("series", series, "series_id", observations))


def block_reasons(checked_prices: DataFrame, checked_observations: DataFrame, missing: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Everything that fails the gate of each date: one row per violation, missing id and empty dataset."""
    every_date = checked_prices.sparkSession.createDataFrame([(d,) for d in dates], "as_of date")
    kinds = {"market_prices": checked_prices.select("as_of", "violations", F.col("symbol").alias("entity"),
                                                    F.col("file_path").alias("source_ref"), F.col("line_no").alias("line")),
             "economic_observations": checked_observations.select(
                 "as_of", "violations", F.col("series_id").alias("entity"),
                 F.concat("doc_path", F.lit("#"), "series_key").alias("source_ref"), F.col("position").alias("line"))}
    nothing = [F.lit(None).cast("string").alias("source_ref"), F.lit(None).cast("int").alias("line")]
    dataset = F.when(F.col("kind") == "symbol", "market_prices").otherwise("economic_observations")
    found = missing.select("as_of", dataset.alias("dataset"), F.lit("MISSING_COVERAGE").alias("code"), F.col("id").alias("entity"), *nothing)
    for name, rows in kinds.items():
        found = found.unionByName(rows.select("as_of", F.lit(name).alias("dataset"), F.explode("violations").alias("code"), "entity",
                                              "source_ref", F.col("line").cast("int").alias("line")))
        empty = every_date.join(rows.select("as_of").distinct(), "as_of", "left_anti")
        found = found.unionByName(empty.select("as_of", F.lit(name).alias("dataset"), F.lit("EMPTY_DATASET").alias("code"),
                                               F.lit(None).cast("string").alias("entity"), *nothing))
    return found


def gate_table(checked_prices: DataFrame, checked_observations: DataFrame, missing: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Two rows (market_prices, economic_observations) for each date: rows, invalid rows, missing ids, passed.

    Inputs carry a ``violations`` array. Rows, violations and missing ids are unioned and
    counted in one aggregation; ``passed`` is the same on both rows of a date.
    """
    market, economic = F.lit("market_prices"), F.lit("economic_observations")
    # one row without a count keeps datasets that are empty in the table
    seed = checked_prices.sparkSession.createDataFrame([(d,) for d in dates], "as_of date").select(
        "as_of", F.explode(F.array(market, economic)).alias("dataset"), F.lit(None).cast("boolean").alias("bad"), F.lit(0).alias("miss"))
    facts = (
        checked_prices.select("as_of", market.alias("dataset"), (F.size("violations") > 0).alias("bad"), F.lit(0).alias("miss"))
        .unionByName(checked_observations.select("as_of", economic.alias("dataset"), (F.size("violations") > 0).alias("bad"), F.lit(0).alias("miss")))
        .unionByName(missing.select("as_of", F.when(F.col("kind") == "symbol", market).otherwise(economic).alias("dataset"),
                                    F.lit(None).cast("boolean").alias("bad"), F.lit(1).alias("miss")))
        .unionByName(seed)
    )
    counts = facts.groupBy("as_of", "dataset").agg(
        F.count("bad").alias("rows"),
        F.count_if(F.col("bad")).alias("invalid_rows"),
        F.sum("miss").cast("bigint").alias("missing_ids"),
    )
    ok = (F.col("rows") > 0) & (F.col("invalid_rows") == 0) & (F.col("missing_ids") == 0)
    passed = F.min(ok.cast("int")).over(Window.partitionBy("as_of")) == 1
    return counts.select("as_of", "dataset", "rows", "invalid_rows", "missing_ids", passed.alias("passed"))


def series_scope_report(symbols: DataFrame, series: DataFrame, symbols_in_data: DataFrame,
                        series_in_documents: DataFrame, series_in_data: DataFrame) -> DataFrame:
    """Per cleaned id of a universe or of the documents: configured, entries and whether it has data.

    ``symbols_in_data``, ``series_in_documents`` and ``series_in_data`` are single ``id``
    columns of cleaned ids.
    """
    sym = configured_ids(symbols, "symbol")
    ser = configured_ids(series, "series_id")
    sym_rows = sym.join(symbols_in_data.distinct().withColumn("in_data", F.lit(True)), "id", "left").select(
        F.lit("symbol").alias("kind"), "id", F.lit(True).alias("configured"), "entries",
        F.coalesce("in_data", F.lit(False)).alias("in_data"),
    )
    ser_ids = ser.select("id").unionByName(series_in_documents.filter(F.col("id") != "")).distinct()
    ser_rows = (
        ser_ids.join(ser, "id", "left")
        .join(series_in_data.distinct().withColumn("in_data", F.lit(True)), "id", "left")
        .select(
            F.lit("series").alias("kind"), "id", F.col("entries").isNotNull().alias("configured"),
            F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
            F.coalesce("in_data", F.lit(False)).alias("in_data"),
        )
    )
    return sym_rows.unionByName(ser_rows)
