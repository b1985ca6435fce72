"""Column roles, schemas, constants and error types shared by all modules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T


class LedgerSchemaError(Exception):
    """The ledger does not hold exactly the columns source_date and datetime_of_processing."""


class UnsupportedFormatError(Exception):
    """A table was to be written in a format other than csv or parquet."""


# The 14 columns of a delivered one-minute bar, in the delivery's standard order.
BAR_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Mnemonic", T.StringType()),
        T.StructField("SecurityDesc", T.StringType()),
        T.StructField("SecurityType", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("SecurityID", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Time", T.StringType()),
        T.StructField("StartPrice", T.DoubleType()),
        T.StructField("MaxPrice", T.DoubleType()),
        T.StructField("MinPrice", T.DoubleType()),
        T.StructField("EndPrice", T.DoubleType()),
        T.StructField("TradedVolume", T.LongType()),
        T.StructField("NumberOfTrades", T.IntegerType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]

# Stored bars carry the file they came from and when that file landed.
STORED_BAR_SCHEMA = T.StructType(
    BAR_SCHEMA.fields
    + [
        T.StructField("source_key", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)
STORED_BAR_COLUMNS = [f.name for f in STORED_BAR_SCHEMA.fields]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("opening_price_eur", T.DoubleType()),
        T.StructField("closing_price_eur", T.DoubleType()),
        T.StructField("minimum_price_eur", T.DoubleType()),
        T.StructField("maximum_price_eur", T.DoubleType()),
        T.StructField("daily_traded_volume", T.LongType()),
        T.StructField("change_prev_closing_percent", T.DoubleType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# The ledger of processed source dates: its two column names and text formats.
LEDGER_DATE_COL = "source_date"
LEDGER_STAMP_COL = "datetime_of_processing"
LEDGER_COLUMNS = [LEDGER_DATE_COL, LEDGER_STAMP_COL]
LEDGER_DATE_FORMAT = "yyyy-MM-dd"
LEDGER_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# First date returned by the pending window when no day is pending.
NOTHING_PENDING = dt.date(2200, 1, 1)

# File formats a report or table may be written in.
FILE_FORMATS = ("csv", "parquet")

# Field values that delivered CSV files use for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>"]


@dataclass(frozen=True)
class SourceColumns:
    """Which bar columns play which role in the report.

    ``projected`` is the configured source projection: a bar missing any of
    these values is dropped before the report is built, even for columns the
    report never reads (Mnemonic, EndPrice).
    """

    projected: tuple[str, ...] = (
        "ISIN",
        "Mnemonic",
        "Date",
        "Time",
        "StartPrice",
        "EndPrice",
        "MinPrice",
        "MaxPrice",
        "TradedVolume",
    )
    isin: str = "ISIN"
    date: str = "Date"
    time: str = "Time"
    start_price: str = "StartPrice"
    min_price: str = "MinPrice"
    max_price: str = "MaxPrice"
    traded_volume: str = "TradedVolume"


@dataclass(frozen=True)
class ReportColumns:
    """Names of the report's value columns."""

    opening_price: str = "opening_price_eur"
    closing_price: str = "closing_price_eur"
    minimum_price: str = "minimum_price_eur"
    maximum_price: str = "maximum_price_eur"
    traded_volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_percent"

    def price_columns(self) -> list[str]:
        return [self.opening_price, self.closing_price, self.minimum_price, self.maximum_price]


@dataclass(frozen=True)
class SnapshotTarget:
    """Where each run's report file goes: ``<prefix><run time>.<file_format>``.

    ``time_pattern`` is a Spark datetime pattern.
    """

    prefix: str = "report1/daily_report_"
    time_pattern: str = "yyyyMMdd_HHmmss"
    file_format: str = "parquet"


@dataclass(frozen=True)
class DailyJobConfig:
    """Configuration of the incremental daily report job.

    ``start_date`` is the earliest day the job ever reports. ``lookback_days``
    is how many calendar days before the first pending day are read so that
    the first day's change has a previous opening.
    """

    start_date: dt.date
    source: SourceColumns = field(default_factory=SourceColumns)
    report: ReportColumns = field(default_factory=ReportColumns)
    snapshot: SnapshotTarget = field(default_factory=SnapshotTarget)
    lookback_days: int = 1
