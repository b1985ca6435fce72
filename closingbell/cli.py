"""Command line for the daily job: ``spark-submit -m closingbell.cli ...`` or ``python -m closingbell.cli``.

Example::

    python -m closingbell.cli --start-date 2024-01-02 \\
        --bar-store s3a://bars --ledger s3a://meta/ledger \\
        --warehouse s3a://dwh/daily_report --snapshots s3a://reports

The run date defaults to today and the run time to now. The session's
``spark.checkpoint.dir`` must name storage every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from closingbell.config import DailyJobConfig, SnapshotTarget
from closingbell.plans.daily_job import JobLocations, run_daily_job
from closingbell.sinks.warehouse import CatalogTable


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="closingbell", description="Run the incremental daily report job once.")
    p.add_argument("--start-date", required=True, type=dt.date.fromisoformat, help="earliest day ever reported")
    p.add_argument("--today", type=dt.date.fromisoformat, default=dt.date.today(), help="run date (default: today)")
    p.add_argument("--bar-store", required=True, help="root of the delivered CSV files")
    p.add_argument("--store-layout", choices=["prefix", "hive"], default="prefix")
    p.add_argument("--store-encoding", default="UTF-8", help="character set of the delivered files")
    p.add_argument("--ledger", required=True, help="CSV ledger folder")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help="Date-partitioned warehouse table folder")
    target.add_argument("--warehouse-table", type=CatalogTable, help="warehouse table's name in the catalog")
    p.add_argument("--warehouse-format", default="parquet")
    p.add_argument("--snapshots", default=None, help="root for per-run snapshot files (optional)")
    p.add_argument("--snapshot-format", choices=["csv", "parquet"], default="parquet")
    p.add_argument("--lookback-days", type=int, default=1)
    p.add_argument(
        "--publish-mode",
        choices=["append", "replace_dates"],
        default="replace_dates",
        help="replace_dates makes a rerun rewrite its dates instead of appending them twice",
    )
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("closingbell-daily-report").getOrCreate()
    config = DailyJobConfig(
        start_date=args.start_date,
        snapshot=SnapshotTarget(file_format=args.snapshot_format),
        lookback_days=args.lookback_days,
    )
    locations = JobLocations(
        bar_store=args.bar_store,
        ledger=args.ledger,
        warehouse=args.warehouse or args.warehouse_table,
        snapshots=args.snapshots,
        store_layout=args.store_layout,
        store_encoding=args.store_encoding,
        warehouse_format=args.warehouse_format,
    )
    result = run_daily_job(spark, config, locations, args.today, dt.datetime.now(), args.publish_mode)
    logging.info(
        "first date %s, %d days read, published=%s, snapshot=%s, recorded=%s",
        result.first_date,
        len(result.read_dates),
        result.published,
        result.snapshot,
        result.recorded,
    )


if __name__ == "__main__":
    main()
