"""Daily returns of symbols, by sector and against each other."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import clean_identifier

BLOCK_SYMBOLS = 512
"""Symbols whose returns are compared at a time, on average; two blocks are a few megabytes."""


def last_bars(bars: DataFrame) -> DataFrame:
    """The latest bar of each symbol and trade date, as a struct ``bar``."""
    return bars.groupBy("symbol", "trade_date").agg(F.max(F.struct("event_time", "event_id", "adjusted_close", "close")).alias("bar"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return of each symbol on each trade date but its first: (symbol, trade_date, day_return).

    ``bars`` are valid daily bars of one download date, so that all prices are adjusted for the same events. The latest
    bar of a date counts. Prices are adjusted closes; a symbol that has none at all is followed by its closes.
    """
    adjusted = F.count("bar.adjusted_close").over(Window.partitionBy("symbol")) > 0
    priced = last_bars(bars).select("symbol", "trade_date", F.when(adjusted, F.col("bar.adjusted_close")).otherwise(F.col("bar.close")).alias("price"))
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return (priced.filter(F.col("price").isNotNull()).withColumn("day_return", F.col("price") / before - 1)
            .filter(F.col("day_return").isNotNull()).select("symbol", "trade_date", "day_return"))


def sector_returns(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Mean return of every sector on every trade date. A symbol listed under several sectors belongs to the first by name."""
    sectors = universe.groupBy(clean_identifier(F.col("symbol")).alias("symbol")).agg(F.min("sector").alias("sector"))
    return returns.join(sectors, "symbol").groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("day_return").alias("mean_return"), F.count_if(F.col("day_return") > 0).alias("rising"))


def correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``left`` with every row of ``right`` over the days both have, and these days' number.

    Missing days are NaN, as are correlations of pairs with too few common days or a side that never changes on them.
    """
    sides = []
    for rows in (left, right):
        there = ~np.isnan(rows)
        # a correlation stays the same when a side is shifted; small numbers keep the sums exact enough
        centred = np.where(there, rows - np.nanmean(rows, axis=1, keepdims=True), 0)
        sides.append((there.astype(float), centred))
    (has_x, x), (has_y, y) = sides
    days = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    spread_x = days * ((x * x) @ has_y.T) - sum_x * sum_x
    spread_y = days * (has_x @ (y * y).T) - sum_y * sum_y
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    found[days < min_days] = np.nan
    # rounding can hide that a side is constant: where its spread is next to nothing, the returns themselves decide
    slight = (spread_x <= 1e-9 * days * ((x * x).sum(1)[:, None] + 1e-300)) | (spread_y <= 1e-9 * days * ((y * y).sum(1)[None, :] + 1e-300))
    for i, j in np.argwhere(slight & ~(days < min_days)):
        common = (has_x[i] > 0) & (has_y[j] > 0)
        a, b = left[i, common], right[j, common]
        found[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return found, days


def _block_peers(k: int, min_days: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def peers(key: tuple, rows: pa.Table) -> pa.Table:
        """The best ``k`` peers of every symbol of one block within the other, and the reverse."""
        low, high = (x.as_py() for x in key)
        block = np.asarray(rows["block"])
        names = np.asarray(rows["symbol"].to_pylist(), object)
        returns = np.array(rows["returns"].to_pylist(), float)
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = {"symbol": [], "peer": [], "correlation": [], "days": []}
        if len(one) and len(other):
            matrix, days = correlations(returns[one], returns[other], min_days)
            for side, rows_of, peers_of, scores, common in ((0, one, other, matrix, days), (1, other, one, matrix.T, days.T)):
                if side and low == high:
                    continue
                for i, name in enumerate(names[rows_of]):
                    score = np.where(names[peers_of] == name, np.nan, scores[i])
                    best = np.argsort(-score, kind="stable")[:k]
                    best = best[~np.isnan(score[best])]
                    found["symbol"] += [name] * len(best)
                    found["peer"] += names[peers_of][best].tolist()
                    found["correlation"] += score[best].tolist()
                    found["days"] += common[i][best].astype(int).tolist()
        return pa.table({"symbol": pa.array(found["symbol"], pa.string()), "peer": pa.array(found["peer"], pa.string()),
                         "correlation": pa.array(found["correlation"], pa.float64()), "days": pa.array(found["days"], pa.int64())})
    return peers


def correlated_symbols(returns: DataFrame, first: dt.date, last: dt.date, k: int, min_days: int) -> DataFrame:
    """For every symbol the ``k`` others whose returns from ``first`` to ``last`` correlate most: symbol, rank, peer, correlation, days.

    Every symbol's returns become one row of a matrix. Symbols are dealt into blocks, each pair of blocks is compared
    in one task by a few matrix products, and only the best peers of each symbol leave it.
    """
    # days without a return stay null in the array, and become NaN in the matrix
    by_day = F.map_from_entries(F.collect_list(F.struct(F.datediff("trade_date", F.lit(first)).alias("day"), "day_return")))
    n_days = (last - first).days
    rows = returns.groupBy("symbol").agg(by_day.alias("by_day")).select(
        "symbol", F.transform(F.sequence(F.lit(0), F.lit(n_days)), lambda day: F.try_element_at("by_day", day)).alias("returns"))
    blocks = returns.select("symbol").distinct().count() // BLOCK_SYMBOLS + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = pairs.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(
        _block_peers(k, min_days), "symbol string, peer string, correlation double, days long")
    best = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("symbol", "rank", "peer", "correlation", "days")
