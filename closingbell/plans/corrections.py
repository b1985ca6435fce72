"""Correcting the published report: late days, or the whole history.

The daily job reads each delivery day once. Bars that arrive after their day
was processed never reach the warehouse by it; :func:`repair_late_days`
brings them in. :func:`rebuild_history` replaces the table by a report over
all stored bars. Both write the ledger last, so a run that stops before can be
run again and gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.operators.bars import dealt_out, dedupe_redelivered, split_valid
from closingbell.operators.report import daily_report
from closingbell.plans import ledger as ledger_ops
from closingbell.sinks.warehouse import WarehouseTable
from closingbell.tables import ensure_checkpoint_dir


def due_rows(bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report rows to publish again because bars arrived after their day was processed.

    These are the rows of late days, and of processed days whose previous
    observed day is late, because their change depends on its opening. Days
    not yet processed are left to the daily job.
    """
    processed = ledger_ops.processed_dates(ledger).select(F.col("source_date").alias("Date"), F.lit(True).alias("_processed"))
    late = ledger_ops.stale_ledger_dates(ledger, bars).select(F.col("source_date").alias("Date"), F.lit(True).alias("_late"))
    # Both hold one row per calendar day, so they are broadcast to the report.
    days = processed.join(late, "Date", "left")
    report = daily_report(bars, None)
    marked = report.join(F.broadcast(days), "Date", "left").withColumn(
        "_after_late", F.lag("_late").over(Window.partitionBy("ISIN").orderBy("Date"))
    )
    return marked.where("_late or _processed and _after_late").select(*report.columns)


def repair_late_days(
    spark: SparkSession, bars: DataFrame, ledger_path: str, table: WarehouseTable, run_time: dt.datetime
) -> bool:
    """Put the due rows into the warehouse table, then record their days; False if none is due.

    All stored rows of a due instrument and day give way to the one due row;
    other rows stay as they are.
    """
    ensure_checkpoint_dir(spark)
    due = due_rows(bars, ledger_ops.read_ledger(spark, ledger_path)).checkpoint()
    if not table.upsert(due):
        return False
    days = due.select(F.col("Date").alias("source_date")).distinct()
    return ledger_ops.append_to_ledger(spark, ledger_path, days, run_time)


def rebuild_history(
    spark: SparkSession,
    bars: DataFrame,
    ledger_path: str,
    table: WarehouseTable,
    rejected_bars: str,
    first_day: dt.date,
    last_day: dt.date,
    run_time: dt.datetime,
) -> None:
    """Replace the whole warehouse table by the report over all valid bars, each counted once.

    Bars that break a validation rule go to ``rejected_bars`` with their
    reason. The calendar days from ``first_day`` to ``last_day`` are recorded
    as processed once the table is written. The bars are counted first: the more
    there are, the more tasks share them, so that a task's memory stays the same.
    """
    ensure_checkpoint_dir(spark)
    n_bars = bars.count()
    good, rejected = split_valid(dedupe_redelivered(bars, n_bars=n_bars).checkpoint())
    rejected.write.mode("overwrite").parquet(rejected_bars)
    table.replace_all(daily_report(dealt_out(good, ["ISIN", "Date"], n_bars), None))
    ledger_ops.append_to_ledger(spark, ledger_path, ledger_ops.calendar_days(spark, first_day, last_day), run_time)
