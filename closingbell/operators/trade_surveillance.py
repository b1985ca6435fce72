"""Trades that look like mistakes, judged by the market just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.trades import counted_trades


def _price_ranges(bars: DataFrame) -> DataFrame:
    """Lowest and highest price of an instrument in each minute with a bar, ``low`` and ``high``."""
    low, high = F.col("MinPrice"), F.col("MaxPrice")
    finite = ~F.isnan(low) & ~F.isnan(high) & (high < float("inf"))
    usable = bars.where((low > 0) & (low <= high) & finite)
    return usable.groupBy("ISIN", "Date", "Time").agg(F.min(low).alias("low"), F.max(high).alias("high"))


def off_market_trades(trades: DataFrame, bars: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Trades priced more than ``tolerance`` outside the latest earlier minute's range of the same day.

    Every minute with a trade is given its reference minute first, once; the
    trades then find it by an equality join. However many trades an instrument
    has, only its minutes are put in order.
    """
    judged = counted_trades(trades).withColumn("minute", F.date_format("traded_at", "HH:mm"))
    ranges = _price_ranges(bars).select("ISIN", "Date", F.col("Time").alias("minute"), F.struct("Time", "low", "high").alias("range"))
    asked = judged.select("ISIN", "Date", "minute").distinct().withColumn("range", F.lit(None).cast(ranges.schema["range"].dataType))
    # A minute's own range comes after the question, so it never answers it.
    in_turn = Window.partitionBy("ISIN", "Date").orderBy("minute", F.col("range").isNotNull())
    latest = F.last("range", ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, 0))
    minutes = ranges.unionByName(asked).withColumn("reference", latest).where("range is null and reference is not null")
    price, low, high = F.col("price"), F.col("reference_low"), F.col("reference_high")
    deviation = F.when(price > high, (price - high) / high).when(price < low, (price - low) / low).otherwise(0.0)
    return (
        judged.join(minutes.drop("range"), ["ISIN", "Date", "minute"])
        .select(
            "trade_id",
            "ISIN",
            "traded_at",
            "price",
            F.col("reference.Time").alias("reference_time"),
            F.col("reference.low").alias("reference_low"),
            F.col("reference.high").alias("reference_high"),
        )
        .withColumn("deviation", deviation)
        .where(F.abs("deviation") > tolerance)
    )
