"""The ledger of processed source dates and the pending window it implies.

The ledger is a small table of two text columns: ``source_date``
(``yyyy-MM-dd``) and ``datetime_of_processing`` (``yyyy-MM-dd HH:mm:ss``, on
some old rows a bare ``yyyy-MM-dd``). Runs append one row per processed day;
reruns make a date appear more than once. It is stored as a CSV folder with a
header, so every run adds part files and never rewrites old rows.

The pending window of a run with start date S and run date T:

* no ledger: first date S, read every calendar day S-1 .. T;
* some day in S .. T missing: M = earliest missing day, first date M, read
  M-1 .. T (days already processed after M are read again);
* nothing missing: first date 2200-01-01 and nothing to read.

The day before the first date is read only so that the first day's change
has a previous opening; it is not recorded afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from closingbell.config import (
    LEDGER_COLUMNS,
    LEDGER_DATE_COL,
    LEDGER_DATE_FORMAT,
    LEDGER_STAMP_COL,
    LEDGER_STAMP_FORMAT,
    NOTHING_PENDING,
    LedgerSchemaError,
)
from closingbell.functions.dates import (
    as_date_literal,
    day_sequence,
    parse_iso_date,
    parse_processing_stamp,
)
from closingbell.operators.report import complete_bars


def ledger_columns_valid(columns: list[str]) -> bool:
    """True when the names are exactly source_date and datetime_of_processing, any order."""
    return sorted(columns) == sorted(LEDGER_COLUMNS)


def check_ledger(ledger: DataFrame) -> DataFrame:
    """Return the ledger, or raise LedgerSchemaError when its columns are wrong."""
    if not ledger_columns_valid(ledger.columns):
        raise LedgerSchemaError(f"ledger columns {ledger.columns} != {LEDGER_COLUMNS}")
    return ledger


def stored_ledger_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of a CSV ledger's header, as stored; None when it is absent."""
    try:
        first = spark.read.option("header", False).csv(path).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    if first is None:
        return None
    return [v for v in first]


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV ledger folder as text columns; None when it does not exist.

    Columns are taken from the header, never inferred, and must be the two
    ledger columns in either order.
    """
    columns = stored_ledger_columns(spark, path)
    if columns is None:
        return None
    if not ledger_columns_valid(columns):
        raise LedgerSchemaError(f"ledger columns {columns} != {LEDGER_COLUMNS}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .csv(path)
    )


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger's text columns as a DATE and a wall-clock processing TIMESTAMP_NTZ."""
    return ledger.select(
        parse_iso_date(F.col(LEDGER_DATE_COL)).alias(LEDGER_DATE_COL),
        parse_processing_stamp(F.col(LEDGER_STAMP_COL)).alias("processed_at"),
    )


def processed_dates(ledger: DataFrame) -> DataFrame:
    """Distinct processed source dates as DATE."""
    if LEDGER_DATE_COL not in ledger.columns:
        raise LedgerSchemaError(f"ledger has no {LEDGER_DATE_COL} column")
    return (
        ledger.select(parse_iso_date(F.col(LEDGER_DATE_COL)).alias(LEDGER_DATE_COL))
        .where(F.col(LEDGER_DATE_COL).isNotNull())
        .distinct()
    )


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date, name: str = LEDGER_DATE_COL) -> DataFrame:
    """One row per calendar day from start to end inclusive (none when start > end)."""
    return spark.range(1).select(
        F.explode(day_sequence(as_date_literal(start), as_date_literal(end))).alias(name)
    )


def missing_dates(spark: SparkSession, ledger: DataFrame, start: dt.date, today: dt.date) -> DataFrame:
    """Calendar days S .. T that the ledger lacks (anti join of the day spine)."""
    return calendar_days(spark, start, today).join(
        F.broadcast(processed_dates(ledger)), LEDGER_DATE_COL, "left_anti"
    )


def earliest_missing_date(spark: SparkSession, ledger: DataFrame, start: dt.date, today: dt.date) -> DataFrame:
    """Exactly one row: the earliest missing day, null when nothing is missing."""
    return missing_dates(spark, ledger, start, today).agg(
        F.min(LEDGER_DATE_COL).alias("earliest_missing")
    )


def pending_window(
    spark: SparkSession,
    ledger: DataFrame | None,
    start: dt.date,
    today: dt.date,
    lookback_days: int = 1,
) -> DataFrame:
    """One row: the first date to report and the ascending list of days to read."""
    s, t = as_date_literal(start), as_date_literal(today)
    if ledger is None:
        return spark.range(1).select(
            s.alias("first_date"),
            day_sequence(F.date_sub(s, lookback_days), t).alias("read_dates"),
        )
    check_ledger(ledger)
    m = F.col("earliest_missing")
    return earliest_missing_date(spark, ledger, start, today).select(
        F.coalesce(m, F.lit(NOTHING_PENDING)).alias("first_date"),
        F.when(m.isNull(), F.array().cast("array<date>"))
        .otherwise(day_sequence(F.date_sub(m, lookback_days), t))
        .alias("read_dates"),
    )


def dates_to_record(window: DataFrame) -> DataFrame:
    """Days of the window on or after its first date: what a run marks as done."""
    return (
        window.select("first_date", F.explode("read_dates").alias(LEDGER_DATE_COL))
        .where(F.col(LEDGER_DATE_COL) >= F.col("first_date"))
        .select(LEDGER_DATE_COL)
    )


def ledger_rows(dates: DataFrame, stamp: dt.datetime, column_order: list[str] | None = None) -> DataFrame:
    """Ledger rows for ``dates`` (a DATE column source_date), all with one stamp."""
    stamp_text = stamp.strftime("%Y-%m-%d %H:%M:%S")
    rows = dates.select(
        F.date_format(LEDGER_DATE_COL, LEDGER_DATE_FORMAT).alias(LEDGER_DATE_COL),
        F.lit(stamp_text).alias(LEDGER_STAMP_COL),
    )
    return rows.select(*(column_order or LEDGER_COLUMNS))


def append_to_ledger(spark: SparkSession, path: str, dates: DataFrame, stamp: dt.datetime) -> bool:
    """Append one row per date to the CSV ledger at ``path``; create it if absent.

    The existing ledger's columns are checked before anything is written, and
    new rows follow its column order. An empty date list writes nothing and
    returns False. Old rows, duplicates included, are never touched.
    """
    columns = stored_ledger_columns(spark, path)
    if columns is not None and not ledger_columns_valid(columns):
        raise LedgerSchemaError(f"ledger columns {columns} != {LEDGER_COLUMNS}")
    new_rows = ledger_rows(dates, stamp, columns)
    if new_rows.isEmpty():
        return False
    # Ledger rows are one per calendar day: a single part file per append.
    new_rows.coalesce(1).write.mode("append").option("header", True).csv(path)
    return True


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Source dates recorded more than once, with their first and last stamps."""
    stamp = parse_processing_stamp(F.col(LEDGER_STAMP_COL))
    return (
        ledger.groupBy(LEDGER_DATE_COL)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min(stamp).alias("first_stamp"),
            F.max(stamp).alias("last_stamp"),
        )
        .where(F.col("n_records") >= 2)
    )


def stale_ledger_dates(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Processed dates that got bars delivered after they were processed.

    ``processed_at`` is the date's earliest stamp. The ledger holds one row
    per processed calendar day, so its per-date table is broadcast to the
    bar scan; only (Date, delivered_at) of the bars is read, and the count is
    partially aggregated before its shuffle.
    """
    processed = (
        parse_ledger(ledger)
        .where(F.col(LEDGER_DATE_COL).isNotNull())
        .groupBy(LEDGER_DATE_COL)
        .agg(F.min("processed_at").alias("processed_at"))
    )
    late = bars.select(F.col("Date").alias(LEDGER_DATE_COL), "delivered_at").join(
        F.broadcast(processed), LEDGER_DATE_COL
    )
    return (
        late.where(F.col("delivered_at") > F.col("processed_at"))
        .groupBy(LEDGER_DATE_COL, "processed_at")
        .agg(F.count(F.lit(1)).alias("late_bars"))
    )


def date_spine(spark: SparkSession, start: dt.date, end: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Every calendar day from ``lookback_days`` before ``start`` to the date in ``end``.

    ``end`` is a one-row DataFrame with a DATE column ``end``; nothing is
    generated when that date is before the first day or null.
    """
    first = F.date_sub(as_date_literal(start), lookback_days)
    return end.select(F.explode(day_sequence(first, F.col("end"))).alias(LEDGER_DATE_COL))


def ledger_dates_explained(ledger: DataFrame) -> DataFrame:
    """Date handling on ledger rows: parsed day, its neighbours, and both texts re-formatted.

    source_date parsed as a DATE, the calendar days before and after it, the
    day as ``yyyy-MM-dd`` text again, the processing stamp parsed, and that
    stamp formatted as ``yyyy-MM-dd HH:mm:ss``.
    """
    day = parse_iso_date(F.col(LEDGER_DATE_COL))
    stamp = parse_processing_stamp(F.col(LEDGER_STAMP_COL))
    return ledger.select(
        day.alias(LEDGER_DATE_COL),
        F.date_sub(day, 1).alias("day_before"),
        F.date_add(day, 1).alias("day_after"),
        F.date_format(day, LEDGER_DATE_FORMAT).alias("source_date_text"),
        stamp.alias("processed_at"),
        F.date_format(stamp, LEDGER_STAMP_FORMAT).alias("processed_at_text"),
    )


def ledger_repair_plan(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Days to report again because bars arrived after the day was processed.

    A late bar is a complete bar of a processed day D delivered after D's
    earliest processing stamp. Rerunning D fixes D's rows; the next observed
    day of each affected instrument must be rerun too, since its change
    compares with D's opening. One row per day to rerun with the number of
    instruments that had late bars that day and the number whose change
    depends on a late day before it. The next day comes from a ``lead`` over
    each instrument's own trading days (one row per day), so no window spans
    instruments.
    """
    processed = (
        parse_ledger(ledger)
        .where(F.col(LEDGER_DATE_COL).isNotNull())
        .groupBy(LEDGER_DATE_COL)
        .agg(F.min("processed_at").alias("processed_at"))
    )
    good = complete_bars(bars).select("ISIN", "Date", "delivered_at")
    # One row per processed calendar day: bounded, safe to broadcast.
    late = (
        good.join(F.broadcast(processed.withColumnRenamed(LEDGER_DATE_COL, "Date")), "Date")
        .where(F.col("delivered_at") > F.col("processed_at"))
        .select("ISIN", "Date")
        .distinct()
    )
    days = good.select("ISIN", "Date").distinct()
    following = days.withColumn("_next", F.lead("Date").over(Window.partitionBy("ISIN").orderBy("Date")))
    dependent = (
        late.join(following, ["ISIN", "Date"])
        .where(F.col("_next").isNotNull())
        .select("ISIN", F.col("_next").alias("Date"))
    )
    # Distinct (instrument, day, kind) rows first, so plain sums count
    # distinct instruments without a multi-distinct aggregate.
    flagged = (
        late.withColumn("_late", F.lit(1))
        .unionByName(dependent.withColumn("_late", F.lit(0)))
        .distinct()
    )
    return flagged.groupBy(F.col("Date").alias(LEDGER_DATE_COL)).agg(
        F.sum("_late").cast("bigint").alias("late_instruments"),
        F.sum(F.lit(1) - F.col("_late")).cast("bigint").alias("dependent_instruments"),
    )
