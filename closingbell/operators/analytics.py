"""Market analytics over bars and the daily report.

All of these are aggregations with partial (map-side) combining before their
shuffle, or windows over already-aggregated daily rows, so a hot instrument
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.config import ReportColumns, SourceColumns
from closingbell.functions.dates import as_date_literal, key_date, week_start
from closingbell.functions.numeric import percent_change
from closingbell.operators.report import (
    complete_bars,
    complete_condition,
    daily_values,
    round_numeric,
)

SOURCE = SourceColumns()
REPORT = ReportColumns()

# Relative accuracy of the approximate aggregates (rank error 1 / ACCURACY).
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def hourly_ohlcv(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """Open, close, low, high, volume and bar count per instrument, day and hour.

    Same rules as the daily report, over complete bars; the hour is the first
    two characters of Time.
    """
    hour = F.expr(f"try_cast(substring({source.time}, 1, 2) AS INT)")
    return (
        complete_bars(bars, source)
        .withColumn("hour", hour)
        .groupBy(source.isin, source.date, "hour")
        .agg(
            F.min(F.struct(source.time, source.start_price))[source.start_price].alias("open"),
            F.max(F.struct(source.time, source.start_price))[source.start_price].alias("close"),
            F.min(source.min_price).alias("low"),
            F.max(source.max_price).alias("high"),
            F.sum(source.traded_volume).cast(T.LongType()).alias("volume"),
            F.count(F.lit(1)).alias("n_bars"),
        )
    )


def weekly_rollup(daily: DataFrame, source: SourceColumns = SOURCE, report: ReportColumns = REPORT) -> DataFrame:
    """Weekly values per instrument from unrounded daily values, prices rounded.

    The week starts on Monday; open is the earliest day's opening and close the
    latest day's closing.
    """
    weekly = (
        daily.withColumn("week_start", week_start(F.col(source.date)))
        .groupBy(source.isin, "week_start")
        .agg(
            F.min(F.struct(source.date, report.opening_price))[report.opening_price].alias("open"),
            F.max(F.struct(source.date, report.closing_price))[report.closing_price].alias("close"),
            F.min(report.minimum_price).alias("low"),
            F.max(report.maximum_price).alias("high"),
            F.sum(report.traded_volume).cast(T.LongType()).alias("volume"),
            F.count(F.lit(1)).cast(T.IntegerType()).alias("trading_days"),
        )
    )
    return round_numeric(weekly)


def instrument_coverage(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """First and last day, days traded, bars and incomplete bars per instrument.

    Two aggregation levels: per instrument-day first (which also yields the
    distinct days), then per instrument over the small daily rows.
    """
    incomplete = F.when(~complete_condition(bars, source.projected), 1).otherwise(0)
    per_day = bars.groupBy(source.isin, source.date).agg(
        F.count(F.lit(1)).alias("n"), F.sum(incomplete).alias("bad")
    )
    return per_day.groupBy(source.isin).agg(
        F.min(source.date).alias("first_date"),
        F.max(source.date).alias("last_date"),
        F.count(F.lit(1)).cast(T.IntegerType()).alias("trading_days"),
        F.sum("n").cast(T.LongType()).alias("n_bars"),
        F.sum("bad").cast(T.LongType()).alias("n_incomplete"),
    )


def daily_market_summary(report_df: DataFrame, report: ReportColumns = REPORT) -> DataFrame:
    """Per day: instruments reported, total volume, rising/falling/flat/no-change counts."""
    change = F.col(report.change)

    def count_if(cond):
        return F.count(F.when(cond, 1)).cast(T.LongType())

    return report_df.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n_instruments"),
        F.sum(report.traded_volume).cast(T.LongType()).alias("total_volume"),
        count_if(change > 0).alias("n_up"),
        count_if(change < 0).alias("n_down"),
        count_if(change == 0).alias("n_flat"),
        count_if(change.isNull()).alias("n_no_change"),
    )


def top_movers(report_df: DataFrame, n: int = 10, report: ReportColumns = REPORT) -> DataFrame:
    """Per day, the ``n`` instruments with the largest change of the opening.

    Ties are broken by ISIN. ``row_number() <= n`` lets Spark insert a
    per-partition group limit before the shuffle, so each task sends at most
    ``n`` rows per day.
    """
    w = Window.partitionBy("Date").orderBy(F.col(report.change).desc(), F.col("ISIN").asc())
    return (
        report_df.where(F.col(report.change).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("Date", "rank", "ISIN", report.change, report.opening_price)
    )


def most_traded(report_df: DataFrame, n: int = 10, report: ReportColumns = REPORT) -> DataFrame:
    """Per day, the ``n`` instruments with the largest volume and their share of the day."""
    w = Window.partitionBy("Date").orderBy(F.col(report.traded_volume).desc(), F.col("ISIN").asc())
    ranked = (
        report_df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("Date", "rank", "ISIN", report.traded_volume)
    )
    # One row per day: bounded by the calendar, safe to broadcast.
    totals = report_df.groupBy("Date").agg(F.sum(report.traded_volume).alias("_total"))
    return ranked.join(F.broadcast(totals), "Date").select(
        "Date",
        "rank",
        "ISIN",
        report.traded_volume,
        F.when(F.col("_total") != 0, F.col(report.traded_volume) / F.col("_total"))
        .cast(T.DoubleType())
        .alias("share"),
    )


def mnemonic_conflicts(bars: DataFrame) -> DataFrame:
    """Trading symbols used by two or more instruments, with the sorted instruments.

    Pairs (Mnemonic, ISIN) are made distinct first, so the per-symbol list holds
    distinct instruments only: its size is the answer, not the row count.
    """
    pairs = bars.where(F.col("Mnemonic").isNotNull()).select("Mnemonic", "ISIN").distinct()
    return (
        pairs.groupBy("Mnemonic")
        .agg(F.count(F.lit(1)).cast(T.IntegerType()).alias("n_isins"), F.sort_array(F.collect_list("ISIN")).alias("isins"))
        .where(F.col("n_isins") >= 2)
    )


def instrument_trading_gaps(bars: DataFrame) -> DataFrame:
    """Market days inside an instrument's active span on which it has no bar.

    Market days are the distinct days of all bars (one row per day, broadcast).
    Each instrument's span is expanded into calendar days with ``sequence``,
    kept where the market traded, and anti-joined with the instrument's own days.
    """
    days = bars.select("ISIN", "Date").distinct()
    market_days = days.select("Date").distinct()
    spans = days.groupBy("ISIN").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    # Market days are distinct calendar days: bounded, safe to broadcast.
    candidates = spans.select("ISIN", F.explode(F.sequence("lo", "hi")).alias("Date")).join(
        F.broadcast(market_days), "Date"
    )
    return candidates.join(days, ["ISIN", "Date"], "left_anti").select("ISIN", "Date")


def late_arrival_summary(bars: DataFrame) -> DataFrame:
    """Per trading day: bars, bars that came in a later day's file, and the largest delay."""
    file_date = key_date(F.col("source_key"))
    late = file_date > F.col("Date")
    return bars.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(late, 1)).cast(T.LongType()).alias("n_late"),
        F.coalesce(F.max(F.when(late, F.datediff(file_date, F.col("Date")))), F.lit(0)).alias(
            "max_days_late"
        ),
    )


def approx_distinct_instruments_per_day(bars: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct instruments per day (about 1% error)."""
    return bars.groupBy("Date").agg(
        F.approx_count_distinct("ISIN", DISTINCT_RSD).cast(T.DoubleType()).alias("approx_instruments")
    )


def approx_change_percentiles(report_df: DataFrame, report: ReportColumns = REPORT) -> DataFrame:
    """Approximate p50, p90 and p99 of the day's opening changes (actual values)."""
    q = F.percentile_approx(report.change, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        report_df.where(F.col(report.change).isNotNull())
        .groupBy("Date")
        .agg(q.alias("_q"))
        .select("Date", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_volume_quantiles(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """Exact bar count and approximate p50 and p95 of one-minute volume per instrument.

    Quantile sketches are merged from per-task partials, so an instrument
    holding a large share of all bars is summarised without being gathered.
    """
    q = F.percentile_approx(source.traded_volume, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        complete_bars(bars, source)
        .groupBy(source.isin)
        .agg(F.count(F.lit(1)).alias("n_bars"), q.alias("_q"))
        .select(
            source.isin,
            "n_bars",
            F.col("_q")[0].cast(T.DoubleType()).alias("p50"),
            F.col("_q")[1].cast(T.DoubleType()).alias("p95"),
        )
    )


def weekly_rollup_from_bars(bars: DataFrame) -> DataFrame:
    """Weekly rollup straight from bars, over all days."""
    return weekly_rollup(daily_values(bars))



def close_to_close_change(daily: DataFrame, first_date, report: ReportColumns = REPORT) -> DataFrame:
    """Percent change of each day's closing price against the previous observed day's close.

    The published ``change_prev_closing_percent`` compares openings; this is
    the close-to-close figure its name suggests. Built from unrounded daily
    values, rounded like the report, null on an instrument's first day and
    when the previous close is 0.
    """
    w = Window.partitionBy("ISIN").orderBy("Date")
    prev = F.lag(report.closing_price, 1).over(w)
    out = daily.select(
        "ISIN",
        "Date",
        F.col(report.closing_price),
        prev.alias("previous_closing_price"),
    ).withColumn(
        "close_change_percent",
        percent_change(F.col(report.closing_price), F.col("previous_closing_price")),
    )
    return round_numeric(out).where(F.col("Date") >= as_date_literal(first_date))


def volume_anomalies(
    daily: DataFrame,
    first_date,
    lookback: int = 20,
    min_history: int = 5,
    factor: float = 3.0,
    report: ReportColumns = REPORT,
) -> DataFrame:
    """Instrument-days whose volume exceeds ``factor`` times the trailing median.

    The median runs over the instrument's previous ``lookback`` observed
    days (at least ``min_history`` of them). The window is partitioned by
    instrument over one row per day, so its size is bounded by the calendar.
    """
    w = Window.partitionBy("ISIN").orderBy("Date").rowsBetween(-lookback, -1)
    vol = F.col(report.traded_volume)
    # The frame holds at most ``lookback`` values, so collecting it is bounded.
    history = F.sort_array(F.collect_list(vol).over(w))
    n = F.size("_history")
    middle = F.element_at("_history", ((n + 1) / 2).cast("int")).cast(T.DoubleType())
    upper = F.element_at("_history", (n / 2 + 1).cast("int")).cast(T.DoubleType())
    median = F.when(n % 2 == 1, middle).otherwise((middle + upper) / 2)
    scored = (
        daily.select("ISIN", "Date", vol, history.alias("_history"))
        .where(F.size("_history") > 0)
        .select("ISIN", "Date", vol, median.alias("trailing_median"), n.alias("history_days"))
    )
    return scored.where(
        (F.col("history_days") >= min_history)
        & (F.col("trailing_median") > 0)
        & (vol > F.lit(factor) * F.col("trailing_median"))
        & (F.col("Date") >= as_date_literal(first_date))
    ).select(
        "ISIN",
        "Date",
        vol,
        F.col("trailing_median").cast(T.DoubleType()),
        (vol / F.col("trailing_median")).alias("ratio"),
    )
