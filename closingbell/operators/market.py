"""Analyses of whole price histories: a market index, chart indicators and instruments that move alike.

All start from one price per instrument and day, its closing price. Everything
after that works on these few rows, never on single bars.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.report import closing_price
from closingbell.tables import ensure_checkpoint_dir

#: Instruments whose returns are compared with each other in one task.
BLOCK = 1000
LEAST_COMMON_DAYS = 20


def daily_prices(bars: DataFrame) -> DataFrame:
    """``ISIN``, ``Date`` and ``price``: every closing price that is a finite number above 0."""
    price = F.col("closing_price_eur")
    usable = closing_price(bars).where((price > 0) & ~F.isnan(price) & (price < float("inf")))
    return usable.select("ISIN", "Date", price.alias("price"))


def _market_days(prices: DataFrame) -> DataFrame:
    """Each day with a price, its place ``day`` from 0, in order; as many rows as the calendar has days."""
    place = F.row_number().over(Window.orderBy("Date")) - 1
    return prices.select("Date").distinct().select("Date", place.alias("day"))


def daily_returns(prices: DataFrame, days: DataFrame) -> DataFrame:
    """``ISIN``, ``day`` and the log ``return`` where the instrument also has a price on the market day before."""
    by_day = Window.partitionBy("ISIN").orderBy("day")
    placed = prices.join(F.broadcast(days), "Date").select(
        "ISIN", "day", F.log(F.col("price") / F.lag("price").over(by_day)).alias("return"), F.lag("day").over(by_day).alias("before")
    )
    return placed.where("before = day - 1").drop("before")


def market_index(bars: DataFrame) -> DataFrame:
    """The market's return on every day, all instruments weighing the same, and an index that starts at 100.

    An instrument counts on days on which it also had a price the market day
    before, so one that appears or vanishes causes no jump.
    """
    prices = daily_prices(bars)
    days = _market_days(prices)
    members = daily_returns(prices, days).groupBy("day").agg(F.count("*").alias("n"), F.avg("return").alias("mean"))
    so_far = Window.orderBy("day")  # one row per day
    return days.join(members, "day", "left").select(
        "Date",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_members"),
        F.expm1("mean").alias("market_return"),
        (100 * F.exp(F.coalesce(F.sum("mean").over(so_far), F.lit(0.0)))).alias("index_level"),
    )


def _smoothed(prices: list[float], span: int) -> list[float]:
    """The exponential moving average, which starts at the first price."""
    return list(accumulate(prices, lambda e, price: e + (price - e) * 2 / (span + 1)))


def _relative_strength(prices: list[float], span: int) -> list[float | None]:
    """Average gains as a share of average gains and losses, in percent; None until ``span`` changes are known."""
    changes = np.diff(prices)
    out: list[float | None] = [None] * min(len(prices), span)
    if len(changes) < span:
        return out
    gain, loss = np.maximum(changes, 0).tolist(), np.maximum(-changes, 0).tolist()
    gains, losses = sum(gain[:span]) / span, sum(loss[:span]) / span
    for i in range(span, len(prices)):
        if i > span:
            gains, losses = ((span - 1) * gains + gain[i - 1]) / span, ((span - 1) * losses + loss[i - 1]) / span
        out.append(100 * gains / (gains + losses) if gains + losses > 0 else None)
    return out


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages over 20 prices and the relative strength over 14, per instrument and day.

    An instrument has one price per day at most, so its history fits one row.
    """
    history = daily_prices(bars).groupBy("ISIN").agg(F.array_sort(F.collect_list(F.struct("Date", "price"))).alias("days"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).to_pylist()
            smoothed = pa.array([_smoothed(prices, 20) for prices in lists], pa.list_(pa.float64()))
            strength = pa.array([_relative_strength(prices, 14) for prices in lists], pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), batch.column(2), batch.column(1), smoothed, strength], names=names)

    names = ["ISIN", "Date", "price", "ema_20", "rsi_14"]
    schema = "ISIN string, Date array<date>, price array<double>, ema_20 array<double>, rsi_14 array<double>"
    added = history.select("ISIN", "days.price", "days.Date").mapInArrow(add, schema)
    last_20 = Window.partitionBy("ISIN").orderBy("Date").rowsBetween(-19, 0)
    return added.select("ISIN", F.inline(F.arrays_zip(*names[1:]))).select(
        "ISIN",
        "Date",
        "price",
        F.when(F.count("*").over(last_20) == 20, F.avg("price").over(last_20)).alias("sma_20"),
        "ema_20",
        "rsi_14",
    )


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and common days of each row of ``left`` with each of ``right``; NaN marks days without a return.

    Pairs with fewer than the least common days, or where one side never
    changes on them, have NaN instead of a correlation.
    """
    (x, has_x), (y, has_y) = ((np.nan_to_num(m), (~np.isnan(m)).astype(float)) for m in (left, right))
    n = has_x @ has_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        square_x, square_y = (x * x) @ has_y.T, has_x @ (y * y).T
        vary_x, vary_y = square_x - sum_x * sum_x / n, square_y - sum_y * sum_y / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(vary_x * vary_y)
    # What is left of equal returns is rounding error.
    equal = (vary_x <= 1e-13 * square_x) | (vary_y <= 1e-13 * square_y)
    return np.where((n < LEAST_COMMON_DAYS) | equal, np.nan, np.clip(found, -1, 1)), n.astype(np.int64)


def similar_instruments(bars: DataFrame, most: int = 10) -> DataFrame:
    """For each instrument the ``most`` others whose daily returns correlate most with its own.

    Every pair is compared, as products of matrices of instruments by days. A
    task takes two blocks of instruments and keeps only each one's best.
    """
    ensure_checkpoint_dir(bars.sparkSession)
    prices = daily_prices(bars).checkpoint()
    days = _market_days(prices)
    n_days = days.count()
    returns = daily_returns(prices, days).groupBy("ISIN").agg(F.map_from_entries(F.collect_list(F.struct("day", "return"))).alias("by_day"))
    rows = returns.select("ISIN", F.transform(F.sequence(F.lit(0), F.lit(max(n_days - 1, 0))), lambda d: F.col("by_day")[d]).alias("returns"))
    blocks = ceil(rows.count() / BLOCK) or 1
    block = F.pmod(F.xxhash64("ISIN"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select("ISIN", "returns", block.alias("mine"), others.alias("theirs"))
    right = rows.select(F.col("ISIN").alias("ISIN"), F.col("returns").alias("returns"), others.alias("mine"), block.alias("theirs"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = [np.array(row, float) for row in table["returns"].to_pylist()]
        return table["ISIN"].to_numpy(), np.array(values).reshape(len(values), n_days)

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        theirs = theirs.sort_by("ISIN")
        (names, x), (peers, y) = matrix(mine), matrix(theirs)
        found, common = correlations(x, y) if len(x) and len(y) else (np.empty((len(x), len(y))),) * 2
        found = np.where(names[:, None] == peers, np.nan, found)
        order = np.argsort(-np.nan_to_num(np.round(found, 6), nan=-9), axis=1, kind="stable")[:, :most]
        row, column = np.repeat(np.arange(len(names)), order.shape[1]), order.ravel()
        kept = ~np.isnan(found[row, column])
        row, column = row[kept], column[kept]
        columns = [names[row], peers[column], found[row, column], common[row, column].astype(np.int64)]
        kinds = [pa.string(), pa.string(), pa.float64(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["ISIN", "peer_isin", "correlation", "n_common"])

    best = left.groupBy("mine", "theirs").cogroup(right.groupBy("mine", "theirs")).applyInArrow(
        compare, "ISIN string, peer_isin string, correlation double, n_common long"
    )
    order = Window.partitionBy("ISIN").orderBy(F.round("correlation", 6).desc(), F.col("peer_isin"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("ISIN", "rank", "peer_isin", "correlation", "n_common")
