"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the tables as
``<folder>/<name>.parquet`` (price_bars, bar_objects, raw_bar_lines,
report_history, run_ledger), reads what it needs and returns the result
as a lazy DataFrame. Parameters default to the configured daily run over the
first quarter of 2024: reports start on 2024-01-03, the job's start date is
2024-01-02 and its run date 2024-03-28.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import analytics, history, instruments, market, revisions, trade_surveillance, trades
from closingbell.operators import bars as bar_ops
from closingbell.operators import report as rpt
from closingbell.plans import daily_job
from closingbell.plans import ledger as ledger_ops
from closingbell.sinks import files as file_sinks
from closingbell.sinks.warehouse import WarehouseTable
from closingbell.sources import bar_store, delivered_csv, objects
from closingbell.config import REPORT_SCHEMA, STORED_BAR_SCHEMA, SnapshotTarget
from closingbell.tables import read_table, shared_work_dir

# Configured run parameters of the daily job over the first quarter of 2024.
FIRST_REPORT_DATE = dt.date(2024, 1, 3)
JOB_START_DATE = dt.date(2024, 1, 2)
JOB_TODAY = dt.date(2024, 3, 28)
PUBLISH_FROM_DATE = dt.date(2024, 2, 1)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


# --- the daily report and its steps ---------------------------------------


def daily_report(spark: SparkSession, tables_dir: str, first_date: dt.date = FIRST_REPORT_DATE) -> DataFrame:
    """Daily report over all stored bars, days from ``first_date`` on."""
    return rpt.daily_report(_bars(spark, tables_dir), first_date)


def opening_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded opening price per instrument and day."""
    return rpt.opening_price(_bars(spark, tables_dir))


def closing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded closing price (last StartPrice) per instrument and day."""
    return rpt.closing_price(_bars(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, high and volume per instrument and day."""
    return rpt.daily_rollup(_bars(spark, tables_dir))


def previous_opening_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening price beside the previous observed day's opening price."""
    return rpt.previous_opening_price(rpt.opening_price(_bars(spark, tables_dir)))


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded percent change of each day's opening against the previous day's."""
    with_prev = rpt.previous_opening_price(rpt.opening_price(_bars(spark, tables_dir)))
    return rpt.with_percent_change(with_prev).select(
        "ISIN", "Date", rpt.REPORT.change
    )


def round_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table with every double rounded to two decimals."""
    return rpt.round_numeric(read_table(spark, tables_dir, "report_history"))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with low, high and volume under their report names."""
    return rpt.rename_columns(_bars(spark, tables_dir))


def filter_from_date(
    spark: SparkSession, tables_dir: str, first_date: dt.date = PUBLISH_FROM_DATE
) -> DataFrame:
    """Warehouse rows on or after ``first_date``."""
    return rpt.filter_from_date(read_table(spark, tables_dir, "report_history"), first_date)


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report sorted by instrument and date."""
    return rpt.order_report(daily_report(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars cut to the nine configured source columns."""
    return rpt.project_columns(_bars(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected bars with every configured value present."""
    return rpt.drop_incomplete_rows(_bars(spark, tables_dir))


# --- the ledger -------------------------------------------------------------


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.check_ledger(read_table(spark, tables_dir, "run_ledger"))


def processed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source dates already recorded in the ledger."""
    return ledger_ops.processed_dates(_ledger(spark, tables_dir))


def missing_dates(
    spark: SparkSession, tables_dir: str, start: dt.date = JOB_START_DATE, today: dt.date = JOB_TODAY
) -> DataFrame:
    """Calendar days from the start date to today that the ledger lacks."""
    return ledger_ops.missing_dates(spark, _ledger(spark, tables_dir), start, today)


def earliest_missing_date(
    spark: SparkSession, tables_dir: str, start: dt.date = JOB_START_DATE, today: dt.date = JOB_TODAY
) -> DataFrame:
    """The earliest day from the start date to today that the ledger lacks."""
    return ledger_ops.earliest_missing_date(spark, _ledger(spark, tables_dir), start, today)


def pending_window(
    spark: SparkSession, tables_dir: str, start: dt.date = JOB_START_DATE, today: dt.date = JOB_TODAY
) -> DataFrame:
    """First date to report and the days to read."""
    return ledger_ops.pending_window(spark, _ledger(spark, tables_dir), start, today)


def dates_to_record(
    spark: SparkSession, tables_dir: str, start: dt.date = JOB_START_DATE, today: dt.date = JOB_TODAY
) -> DataFrame:
    """Days a run with this window marks as done."""
    return ledger_ops.dates_to_record(pending_window(spark, tables_dir, start, today))


def date_spine(spark: SparkSession, tables_dir: str, start: dt.date = JOB_START_DATE) -> DataFrame:
    """Every calendar day from the day before the start date to the latest trading day of the bars."""
    latest = _bars(spark, tables_dir).agg(F.max("Date").alias("end"))
    return ledger_ops.date_spine(spark, start, latest)


def date_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with their dates parsed, shifted and formatted again."""
    return ledger_ops.ledger_dates_explained(_ledger(spark, tables_dir))


def parse_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with a parsed date and processing timestamp."""
    return ledger_ops.parse_ledger(_ledger(spark, tables_dir))


def ledger_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's stored column names and whether they are the expected two."""
    columns = read_table(spark, tables_dir, "run_ledger").columns
    return spark.createDataFrame(
        [(columns, ledger_ops.ledger_columns_valid(columns))], "columns array<string>, valid boolean"
    )


def ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source dates recorded more than once."""
    return ledger_ops.ledger_duplicates(_ledger(spark, tables_dir))


def ledger_repair_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to report again after late bars, with the instruments affected."""
    return ledger_ops.ledger_repair_plan(_ledger(spark, tables_dir), _bars(spark, tables_dir))


def stale_ledger_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed dates that later received bars."""
    return ledger_ops.stale_ledger_dates(_ledger(spark, tables_dir), _bars(spark, tables_dir))


# --- cleaning bars ----------------------------------------------------------


def bar_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write good bars to a clean table and the others, with the first rule they break, to a quarantine; both as read back."""
    folder = shared_work_dir(spark, "bar-validation")
    good, rejected = bar_ops.split_valid(_bars(spark, tables_dir))
    good.write.parquet(f"{folder}/bars")
    rejected.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/bars").unionByName(
        spark.read.parquet(f"{folder}/quarantine"), allowMissingColumns=True
    )


def drop_exact_duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with exact repeats removed."""
    bars = _bars(spark, tables_dir)
    return bar_ops.drop_exact_duplicates(bars, bars.count())


def dedupe_redelivered_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of every bar sent more than once."""
    bars = _bars(spark, tables_dir)
    return bar_ops.dedupe_redelivered(bars, n_bars=bars.count())


# --- market analytics -------------------------------------------------------


def hourly_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open, close, low, high and volume per instrument."""
    return analytics.hourly_ohlcv(_bars(spark, tables_dir))


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly open, close, low, high and volume per instrument."""
    return analytics.weekly_rollup_from_bars(_bars(spark, tables_dir))


def instrument_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: first and last day, days traded, bars and incomplete bars."""
    return analytics.instrument_coverage(_bars(spark, tables_dir))


def daily_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: instruments, volume and counts of rising, falling and flat openings."""
    return analytics.daily_market_summary(daily_report(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten largest opening changes."""
    return analytics.top_movers(daily_report(spark, tables_dir))


def most_traded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten largest volumes and their share of the day."""
    return analytics.most_traded(daily_report(spark, tables_dir))


def mnemonic_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading symbols shared by several instruments."""
    return analytics.mnemonic_conflicts(_bars(spark, tables_dir))


def instrument_trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market days inside an instrument's span without any of its bars."""
    return analytics.instrument_trading_gaps(_bars(spark, tables_dir))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day, bars that arrived in later files and how late."""
    return analytics.late_arrival_summary(_bars(spark, tables_dir))


def approx_distinct_instruments_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct instruments per day."""
    return analytics.approx_distinct_instruments_per_day(_bars(spark, tables_dir))


def approx_change_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the opening changes per day."""
    return analytics.approx_change_percentiles(daily_report(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p95 of one-minute volume per instrument."""
    return analytics.approx_volume_quantiles(_bars(spark, tables_dir))


# --- the warehouse table ----------------------------------------------------


def dedupe_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a copy of the warehouse table without its exact repeat rows; the table afterwards."""
    table = WarehouseTable(spark, shared_work_dir(spark, "report-history"))
    table.append(read_table(spark, tables_dir, "report_history"))
    table.rewrite_without_repeats()
    return table.read()


def report_history_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument-days held with more than one different row."""
    return history.report_history_conflicts(read_table(spark, tables_dir, "report_history"))


def report_restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows against a fresh recomputation from the bars."""
    return history.report_restatement_diff(
        read_table(spark, tables_dir, "report_history"), daily_report(spark, tables_dir)
    )


# --- sources ----------------------------------------------------------------

LIST_PREFIX = "2024-02-1"
WINDOW_DATES = [dt.date(2024, 2, 9) + dt.timedelta(days=i) for i in range(4)]


def list_files(spark: SparkSession, tables_dir: str, prefix: str = LIST_PREFIX) -> DataFrame:
    """Stored object keys starting with ``prefix``."""
    return objects.list_files(read_table(spark, tables_dir, "bar_objects"), prefix)


def object_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored object classified as bar file or something to skip."""
    return objects.object_listing_audit(read_table(spark, tables_dir, "bar_objects"))


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines parsed once into typed bars by each file's header; rejected lines are stored beside them."""
    lines = delivered_csv.attach_headers(read_table(spark, tables_dir, "raw_bar_lines"))
    folder = shared_work_dir(spark, "scanned-lines")
    delivered_csv.landed_lines(lines, (";", ",")).write.parquet(folder)
    return spark.read.parquet(folder).where("state = 'bar'").select(*bar_store.SCANNED_BAR_SCHEMA.names)


def csv_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files grouped by header layout."""
    return delivered_csv.header_layouts(read_table(spark, tables_dir, "raw_bar_lines"))


def raw_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all lines once and store good ones as typed bars, the others with their reason in a quarantine folder."""
    folder = shared_work_dir(spark, "raw-csv")
    checked = delivered_csv.checked_lines(read_table(spark, tables_dir, "raw_bar_lines"))
    checked.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(folder)
    return spark.read.parquet(folder).where("quarantined = 'true'").select("object_key", "line_no", "line", "reason")


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars with their stored schema."""
    return bar_store.scan_parquet(spark, f"{tables_dir.rstrip('/')}/price_bars.parquet")


def scan_date_window(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Bars of the files delivered on ``dates``."""
    return bar_store.scan_date_window(_bars(spark, tables_dir), WINDOW_DATES if dates is None else dates)


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars and parsed delivered lines in one table, columns matched by name."""
    return bar_store.union_by_name(_bars(spark, tables_dir), scan_csv(spark, tables_dir))


# --- recomputation ----------------------------------------------------------

BACKFILL_FROM = dt.date(2024, 2, 1)
BACKFILL_TO = dt.date(2024, 2, 29)
LOOKBACK_FIRST_DATE = dt.date(2024, 2, 5)
LOOKBACK_DAYS = 3


def backfill_date_range(
    spark: SparkSession, tables_dir: str, date_from: dt.date = BACKFILL_FROM, date_to: dt.date = BACKFILL_TO
) -> DataFrame:
    """The daily report recomputed for an explicit range of days, ignoring the ledger."""
    return daily_job.backfill_report(_bars(spark, tables_dir), date_from, date_to, lookback_days=1)


def report_with_lookback(
    spark: SparkSession,
    tables_dir: str,
    first_date: dt.date = LOOKBACK_FIRST_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The daily report reading ``lookback_days`` calendar days before ``first_date``."""
    return daily_job.report_with_lookback(_bars(spark, tables_dir), first_date, lookback_days)


# --- writing ----------------------------------------------------------------

SNAPSHOT_RUN_TIME = dt.datetime(2024, 3, 28, 18, 0, 0)


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all bars as a CSV folder and return what reads back."""
    target = shared_work_dir(spark, "write-csv")
    file_sinks.write_csv(_bars(spark, tables_dir), target)
    return file_sinks.read_csv(spark, target, STORED_BAR_SCHEMA)


def write_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all bars as a Parquet folder and return what reads back."""
    target = shared_work_dir(spark, "write-parquet")
    file_sinks.write_parquet(_bars(spark, tables_dir), target)
    return spark.read.parquet(target)


def write_table(spark: SparkSession, tables_dir: str, file_format: str = "parquet") -> DataFrame:
    """Write the warehouse table in ``file_format``; one row: written, rows read back."""
    source = read_table(spark, tables_dir, "report_history")
    target = shared_work_dir(spark, f"write-table-{file_format}")
    written = file_sinks.write_table(source, target, file_format)
    n_rows = file_sinks.read_table_folder(spark, target, file_format, source.schema).count() if written else 0
    return spark.createDataFrame([(written, n_rows)], "written boolean, n_rows bigint")


def write_run_snapshot(
    spark: SparkSession, tables_dir: str, run_time: dt.datetime = SNAPSHOT_RUN_TIME
) -> DataFrame:
    """Write the daily report to a snapshot named by the run time; return what reads back."""
    root = shared_work_dir(spark, "snapshots")
    target = SnapshotTarget()
    report = daily_report(spark, tables_dir)
    path = file_sinks.write_run_snapshot(report, root, target, run_time)
    if path is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return file_sinks.read_table_folder(spark, path, target.file_format, REPORT_SCHEMA)


# --- further market analytics -----------------------------------------------


def close_to_close_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close percent change per instrument and day, from the first report date."""
    return analytics.close_to_close_change(rpt.daily_values(_bars(spark, tables_dir)), FIRST_REPORT_DATE)


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument-days trading over three times their trailing 20-day median volume."""
    return analytics.volume_anomalies(rpt.daily_values(_bars(spark, tables_dir)), FIRST_REPORT_DATE)


def instrument_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, name, type and currency of each instrument, with the period in which they held."""
    return instruments.instrument_history(_bars(spark, tables_dir))


def price_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility and deepest fall from a peak per instrument."""
    return instruments.price_risk_report(_bars(spark, tables_dir))


def snapshot_vs_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest snapshot that never reached the warehouse table, or changed there."""
    return history.snapshot_vs_warehouse(
        read_table(spark, tables_dir, "report_snapshots"), read_table(spark, tables_dir, "report_history")
    )


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered file."""
    names = ("bar_objects", "price_bars", "raw_bar_lines")
    return objects.delivery_reconciliation(*[read_table(spark, tables_dir, name) for name in names])


# --- single trades ------------------------------------------------------------


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per instrument and day."""
    return trades.daily_vwap(read_table(spark, tables_dir, "trades"))


def segment_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trading segment's average price and volume share beside the market's."""
    return trades.segment_price_comparison(read_table(spark, tables_dir, "trades"))


def bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price bars built from single trades."""
    return trades.bars_from_trades(read_table(spark, tables_dir, "trades"))


def off_market_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced over 2 % outside the market's range just before them."""
    return trade_surveillance.off_market_trades(read_table(spark, tables_dir, "trades"), _bars(spark, tables_dir))


# --- price histories ----------------------------------------------------------


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return of the whole market and an index of it."""
    return market.market_index(_bars(spark, tables_dir))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages and relative strength per instrument and day."""
    return market.technical_indicators(_bars(spark, tables_dir))


def similar_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each instrument the ten others whose prices move most like its own."""
    return market.similar_instruments(_bars(spark, tables_dir))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of the daily figures as bars kept arriving."""
    return revisions.report_revisions(_bars(spark, tables_dir))
