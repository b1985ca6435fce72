"""Reports and bars from single trades.

A trade counts when its price is a finite number above 0 and its volume is
above 0. Exchanges report some trades again; rows with one trade id are one
trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_trades(trades: DataFrame) -> DataFrame:
    """Each trade that counts, once, with its ``Date``."""
    price = F.col("price")
    finite = ~F.isnan(price) & (price < float("inf"))
    columns = ["trade_id", "ISIN", "TradingSegment", "traded_at", "price", "volume"]
    counts = trades.where((price > 0) & finite & (F.col("volume") > 0))
    return counts.select(*columns, F.to_date("traded_at").alias("Date")).distinct()


def _totals(trades: DataFrame, *keys: str) -> DataFrame:
    return counted_trades(trades).groupBy(*keys).agg(
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
        F.sum("volume").alias("traded_volume"),
        F.count("*").alias("n_trades"),
    )


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price, volume and number of trades per instrument and day."""
    vwap = (F.col("turnover") / F.col("traded_volume")).alias("vwap")
    return _totals(trades, "ISIN", "Date").select("ISIN", "Date", vwap, "traded_volume", "n_trades")


def segment_price_comparison(trades: DataFrame) -> DataFrame:
    """Each trading segment's average price and share of volume beside the whole market's.

    Trades without a segment form a segment of their own.
    """
    market = Window.partitionBy("ISIN", "Date")  # a row per segment, not per trade
    volume = F.sum("traded_volume").over(market)
    return _totals(trades, "ISIN", "Date", "TradingSegment").select(
        "ISIN",
        "Date",
        "TradingSegment",
        (F.col("turnover") / F.col("traded_volume")).alias("segment_vwap"),
        (F.sum("turnover").over(market) / volume).alias("market_vwap"),
        F.col("traded_volume").alias("segment_volume"),
        (F.col("traded_volume") / volume).alias("volume_share"),
    )


def bars_from_trades(trades: DataFrame) -> DataFrame:
    """One-minute price bars; trades at one instant are in the order of their ids."""
    at = F.struct("traded_at", "trade_id", "price")
    return (
        counted_trades(trades)
        .groupBy("ISIN", "Date", F.date_format("traded_at", "HH:mm").alias("Time"))
        .agg(
            F.min(at)["price"].alias("StartPrice"),
            F.max("price").alias("MaxPrice"),
            F.min("price").alias("MinPrice"),
            F.max(at)["price"].alias("EndPrice"),
            F.sum("volume").alias("TradedVolume"),
            F.count("*").cast("int").alias("NumberOfTrades"),
        )
    )
