"""Splits and dividends as they show in adjusted closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.returns import last_bars

TOLERANCE = 1e-4
"""Relative change of adjusted close to close that rounding alone can cause."""


def adjustment_factors(bars: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every event that lowers or raises a symbol's earlier prices: symbol, ex_date, last_close, factor, cumulative_factor.

    ``bars`` are valid daily bars of one download date. An adjusted close is the close times the factors of all later
    events, so where the ratio of the two changes from one bar to the next, an event lies between. ``factor`` is its own,
    ``cumulative_factor`` includes all later ones: closes from the event before up to this one, times it, are the adjusted closes.
    A cash dividend is about ``last_close * (1 - factor)``, with the close of the bar before it. ``ex_date`` is the first trade date after the event;
    it is null if the newest bar is adjusted already for an event after it. Bars without an adjusted close are left out.
    A symbol has one row for each trade date, so its window stays small.
    """
    priced = last_bars(bars).select(
        "symbol", "trade_date", "bar.close", F.try_divide("bar.adjusted_close", "bar.close").alias("ratio")).filter("ratio > 0")
    onward = Window.partitionBy("symbol").orderBy("trade_date")
    events = priced.select(
        "symbol", "trade_date", F.lead("trade_date").over(onward).alias("ex_date"), F.col("close").alias("last_close"),
        (F.col("ratio") / F.lead("ratio", 1, 1.0).over(onward)).alias("factor")).filter(F.abs(F.col("factor") - 1) > tolerance)
    return events.withColumn("cumulative_factor", F.product("factor").over(onward.rowsBetween(0, Window.unboundedFollowing))).drop("trade_date")
