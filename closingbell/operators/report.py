"""The daily report: intraday bars reduced to one row per instrument and day.

Rules, as the published report has always computed them:

* Only *complete* bars count: every configured source column is present
  (not null, and not NaN for doubles), including Mnemonic and EndPrice,
  which the report never reads.
* The opening price is the StartPrice of the day's first bar by ``Time``
  (text order), ties to the lower StartPrice; the closing price is the
  StartPrice (not EndPrice) of the last bar, ties to the higher StartPrice.
* Low, high and volume are min of MinPrice, max of MaxPrice and sum of
  TradedVolume, repeated bars counted every time.
* ``change_prev_closing_percent`` compares the *opening* price with the
  opening price of the instrument's previous observed trading day, despite
  its name; it is null on the first day and when that opening is 0.
* The five doubles are rounded to two decimals (half to even on the binary
  value); rows before the first report date only feed the previous opening.

Physical plan: scan with column pruning, partial aggregate per task, one
shuffle on (instrument, day), final aggregate, one small shuffle of the daily
rows on instrument for the ``lag`` window, then the date filter.
Open and close are fused into the one aggregate as min/max over the struct
(Time, StartPrice) rather than computed by windows; Spark runs that aggregate
sort-based within each task, since a struct ordering key cannot live in its
hash map.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.config import ReportColumns, SourceColumns
from closingbell.functions.dates import as_date_literal
from closingbell.functions.numeric import percent_change as percent_change_expr
from closingbell.functions.numeric import present, round_half_even

SOURCE = SourceColumns()
REPORT = ReportColumns()
PREVIOUS_OPENING = "previous_opening_price"


def project_columns(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """Keep the configured source columns, in configured order.

    A configured column missing from the input is an error.
    """
    missing = [c for c in source.projected if c not in bars.columns]
    if missing:
        raise ValueError(f"bars lack configured columns: {missing}")
    return bars.select(*source.projected)


def complete_condition(bars: DataFrame, columns: tuple[str, ...] | list[str]) -> Column:
    """True when every one of ``columns`` is present (not null, not NaN)."""
    types = {f.name: f.dataType for f in bars.schema.fields}
    return reduce(lambda a, b: a & b, [present(F.col(c), types[c]) for c in columns])


def drop_incomplete_rows(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """Project to the configured columns and drop bars missing any of them."""
    projected = project_columns(bars, source)
    return projected.where(complete_condition(projected, source.projected))


def complete_bars(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """Bars with every configured column present, all input columns kept."""
    return bars.where(complete_condition(bars, source.projected))


def rename_columns(
    bars: DataFrame, source: SourceColumns = SOURCE, report: ReportColumns = REPORT
) -> DataFrame:
    """Key, date and start price, with low, high and volume under their report names."""
    return bars.select(
        F.col(source.isin),
        F.col(source.date),
        F.col(source.start_price),
        F.col(source.min_price).alias(report.minimum_price),
        F.col(source.max_price).alias(report.maximum_price),
        F.col(source.traded_volume).alias(report.traded_volume),
    )


def _first_by_time(source: SourceColumns) -> Column:
    """StartPrice of the smallest Time; ties go to the lower StartPrice."""
    return F.min(F.struct(F.col(source.time), F.col(source.start_price)))[source.start_price]


def _last_by_time(source: SourceColumns) -> Column:
    """StartPrice of the largest Time; ties go to the higher StartPrice."""
    return F.max(F.struct(F.col(source.time), F.col(source.start_price)))[source.start_price]


def opening_price(
    bars: DataFrame, source: SourceColumns = SOURCE, report: ReportColumns = REPORT
) -> DataFrame:
    """Unrounded opening price per instrument and day, over complete bars."""
    return (
        complete_bars(bars, source)
        .groupBy(source.isin, source.date)
        .agg(_first_by_time(source).alias(report.opening_price))
    )


def closing_price(
    bars: DataFrame, source: SourceColumns = SOURCE, report: ReportColumns = REPORT
) -> DataFrame:
    """Unrounded closing price (last StartPrice) per instrument and day."""
    return (
        complete_bars(bars, source)
        .groupBy(source.isin, source.date)
        .agg(_last_by_time(source).alias(report.closing_price))
    )


def daily_rollup(
    bars: DataFrame, source: SourceColumns = SOURCE, report: ReportColumns = REPORT
) -> DataFrame:
    """Lowest low, highest high and summed volume per instrument and day."""
    return (
        complete_bars(bars, source)
        .groupBy(source.isin, source.date)
        .agg(
            F.min(source.min_price).alias(report.minimum_price),
            F.max(source.max_price).alias(report.maximum_price),
            F.sum(source.traded_volume).cast(T.LongType()).alias(report.traded_volume),
        )
    )


def daily_values(
    bars: DataFrame, source: SourceColumns = SOURCE, report: ReportColumns = REPORT
) -> DataFrame:
    """Unrounded open, close, low, high and volume per instrument and day.

    One aggregate over the complete bars; Spark computes it partially in each
    map task before the shuffle, so only one row per instrument-day and task
    crosses the network.
    """
    return (
        complete_bars(bars, source)
        .groupBy(source.isin, source.date)
        .agg(
            _first_by_time(source).alias(report.opening_price),
            _last_by_time(source).alias(report.closing_price),
            F.min(source.min_price).alias(report.minimum_price),
            F.max(source.max_price).alias(report.maximum_price),
            F.sum(source.traded_volume).cast(T.LongType()).alias(report.traded_volume),
        )
    )


def previous_opening_price(
    daily: DataFrame,
    source: SourceColumns = SOURCE,
    report: ReportColumns = REPORT,
    output: str = PREVIOUS_OPENING,
) -> DataFrame:
    """Add the opening price of the instrument's previous observed trading day.

    ``daily`` holds one row per instrument and day. Gaps of any length are
    bridged: the previous row of the instrument, not the previous calendar day.
    """
    by_instrument = Window.partitionBy(source.isin).orderBy(source.date)
    return daily.withColumn(output, F.lag(report.opening_price, 1).over(by_instrument))


def with_percent_change(
    daily: DataFrame,
    report: ReportColumns = REPORT,
    previous: str = PREVIOUS_OPENING,
) -> DataFrame:
    """Add the unrounded percent change of the opening against ``previous``."""
    return daily.withColumn(
        report.change, percent_change_expr(F.col(report.opening_price), F.col(previous))
    )


def round_numeric(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every floating column to ``decimals`` places; other columns unchanged."""
    return df.select(
        *[
            round_half_even(F.col(f.name), decimals).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def filter_from_date(
    df: DataFrame, first_date: dt.date | str, date_column: str = SOURCE.date
) -> DataFrame:
    """Keep rows on or after ``first_date``; there is no upper bound."""
    return df.where(F.col(date_column) >= as_date_literal(first_date))


def order_report(report_df: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """The report sorted by instrument (binary string order), then date."""
    return report_df.orderBy(F.col(source.isin).asc(), F.col(source.date).asc())


def report_from_daily(
    daily: DataFrame,
    first_date: dt.date | str | None,
    source: SourceColumns = SOURCE,
    report: ReportColumns = REPORT,
) -> DataFrame:
    """Finish the report from unrounded daily values: change, rounding, date filter."""
    with_prev = previous_opening_price(daily, source, report)
    changed = with_percent_change(with_prev, report).select(
        source.isin,
        source.date,
        report.opening_price,
        report.closing_price,
        report.minimum_price,
        report.maximum_price,
        report.traded_volume,
        report.change,
    )
    rounded = round_numeric(changed)
    if first_date is None:
        return rounded
    return filter_from_date(rounded, first_date, source.date)


def daily_report(
    bars: DataFrame,
    first_date: dt.date | str | None,
    source: SourceColumns = SOURCE,
    report: ReportColumns = REPORT,
) -> DataFrame:
    """Bars to the daily report: one row per instrument and day on or after ``first_date``.

    Days before ``first_date`` (the look-back) only feed the previous opening.
    ``first_date=None`` keeps every day. Empty input gives an empty report
    with the report schema.
    """
    project_columns(bars, source)
    return report_from_daily(daily_values(bars, source, report), first_date, source, report)
