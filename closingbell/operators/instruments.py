"""The instrument master and risk figures, from stored bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.report import closing_price

ATTRIBUTES = ("Mnemonic", "SecurityDesc", "SecurityType", "Currency")


def instrument_history(bars: DataFrame) -> DataFrame:
    """Each instrument's attributes and the period in which they held.

    A day's value is the last one known that day, by time, then delivery, then
    text; a day without any keeps the previous one. ``valid_to`` is null for
    the current period.
    """
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("Time", "delivered_at", c)))[c].alias(c) for c in ATTRIBUTES
    ]
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    daily = bars.groupBy("ISIN", "Date").agg(*latest)
    known = daily.select("ISIN", "Date", *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in ATTRIBUTES])
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(by_day)) for c in ATTRIBUTES])
    starts = known.withColumn("starts", changed | (F.row_number().over(by_day) == 1)).where("starts")
    until = F.date_sub(F.lead("Date").over(by_day), 1)
    return starts.select("ISIN", F.col("Date").alias("valid_from"), until.alias("valid_to"), *ATTRIBUTES)


def price_risk_report(bars: DataFrame) -> DataFrame:
    """Days, volatility of daily log returns and deepest fall from a peak, per instrument.

    Days whose closing price is not a finite number above 0 are left out.
    """
    price = F.col("closing_price_eur")
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    usable = closing_price(bars).where((price > 0) & ~F.isnan(price) & (price < float("inf")))
    peak = F.max(price).over(by_day)
    daily = usable.select(
        "ISIN", F.log(price / F.lag(price).over(by_day)).alias("return"), ((peak - price) / peak).alias("drawdown")
    )
    return daily.groupBy("ISIN").agg(
        F.count("*").alias("n_days"),
        F.when(F.count("return") > 1, F.stddev_samp("return")).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )
