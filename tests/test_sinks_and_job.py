"""Sinks, the warehouse table and whole daily runs over small files the tests write."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from closingbell.config import REPORT_SCHEMA
from closingbell.operators import report as rpt
from closingbell.plans import ledger as L

D = dt.date


def report_rows(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def write_delivery(root, day, name, text):
    folder = os.path.join(root, day.isoformat())
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume\n"


def test_report_does_not_depend_on_partitioning(spark, sf001):
    bars = spark.read.parquet(os.path.join(sf001, "price_bars.parquet"))
    a = rpt.daily_report(bars, "2024-01-03")
    b = rpt.daily_report(bars.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3)), "2024-01-03")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_command_line_runs_the_job(spark, scratch):
    from closingbell import cli

    store = os.path.join(scratch, "store")
    write_delivery(store, D(2024, 1, 2), "bars.csv", HEADER + "X,M,2024-01-02,09:00,10,1,1,1,100\n")
    ledger = os.path.join(scratch, "ledger")
    cli.main(
        [
            "--start-date", "2024-01-02", "--today", "2024-01-02",
            "--bar-store", store, "--ledger", ledger, "--warehouse", os.path.join(scratch, "wh"),
        ]
    )
    assert [r.source_date for r in L.read_ledger(spark, ledger).collect()] == ["2024-01-02"]
