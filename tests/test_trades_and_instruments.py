"""Trade reports, instrument master and reconciliation on small made-up rows with results worked out by hand."""

import datetime as dt
import math

from closingbell.config import REPORT_SCHEMA
from closingbell.operators import history, instruments, trades
from closingbell.sources import objects

D1, D2, D3 = (dt.date(2024, 5, d) for d in (6, 7, 8))


def made_up_trades(spark):
    def at(minute, second):
        return dt.datetime(2024, 5, 6, 9, minute, second)

    rows = [
        (3, "A", "S1", at(0, 5), 10.0, 10),
        (3, "A", "S1", at(0, 5), 10.0, 10),  # reported again
        (2, "A", "S2", at(0, 5), 20.0, 30),  # same instant, smaller id: first
        (4, "A", None, at(0, 59), 40.0, 10),
        (5, "A", "S1", at(1, 0), 12.0, 5),
        (6, "A", "S1", at(0, 1), 0.0, 5),
        (7, "A", "S1", at(0, 1), float("inf"), 5),
        (8, "A", "S1", at(0, 1), None, 5),
        (9, "A", "S1", at(0, 1), 9.0, None),
    ]
    schema = "trade_id long, ISIN string, TradingSegment string, traded_at timestamp_ntz, price double, volume long"
    return spark.createDataFrame(rows, schema)


def test_vwap_segments_and_bars(spark):
    table = made_up_trades(spark)
    assert [tuple(r) for r in trades.daily_vwap(table).collect()] == [("A", D1, 1160 / 55, 55, 4)]
    by_segment = {r.TradingSegment: tuple(r)[3:] for r in trades.segment_price_comparison(table).collect()}
    assert by_segment == {
        "S1": (160 / 15, 1160 / 55, 15, 15 / 55),
        "S2": (20.0, 1160 / 55, 30, 30 / 55),
        None: (40.0, 1160 / 55, 10, 10 / 55),
    }
    assert sorted(tuple(r) for r in trades.bars_from_trades(table).collect()) == [
        ("A", D1, "09:00", 20.0, 40.0, 10.0, 40.0, 50, 3),
        ("A", D1, "09:01", 12.0, 12.0, 12.0, 12.0, 5, 1),
    ]


def test_instrument_periods(spark):
    seen = dt.datetime(2024, 5, 6, 20)
    rows = [
        ("A", D1, "09:00", seen, "OLD", "n", "t", "EUR"),
        ("A", D1, "10:00", seen, "NEW", None, None, "EUR"),
        ("A", D2, "09:00", seen, None, "n", "t", "EUR"),
        ("A", D3, "09:00", seen, "OLD", "n", "t", "EUR"),
    ]
    bars = spark.createDataFrame(
        rows,
        "ISIN string, Date date, Time string, delivered_at timestamp_ntz, Mnemonic string, SecurityDesc string,"
        " SecurityType string, Currency string",
    )
    assert sorted(tuple(r)[:4] for r in instruments.instrument_history(bars).collect()) == [
        ("A", D1, D2, "NEW"),
        ("A", D3, None, "OLD"),
    ]


def test_risk_figures(spark):
    prices = [("A", D1, 100.0), ("A", D2, 50.0), ("A", D3, 100.0), ("B", D1, 5.0), ("B", D2, 0.0)]
    bars = spark.createDataFrame(
        [(i, "M", d, "09:00", p, 1.0, 1.0, 1.0, 1) for i, d, p in prices],
        "ISIN string, Mnemonic string, Date date, Time string, StartPrice double, EndPrice double, MinPrice double,"
        " MaxPrice double, TradedVolume long",
    )
    a, b = sorted(instruments.price_risk_report(bars).collect())
    assert (a.n_days, a.max_drawdown) == (3, 0.5) and math.isclose(a.volatility, math.sqrt(2) * math.log(2))
    assert tuple(b) == ("B", 1, None, 0.0)


def test_snapshot_against_warehouse(spark):
    def row(isin, price, change=None):
        return (isin, D1, price, 1.0, 1.0, 1.0, 1, change)

    nan = float("nan")
    held = spark.createDataFrame([row("A", 1.0, nan), row("B", 1.0), row("B", 2.0)], REPORT_SCHEMA)
    runs = [(dt.datetime(2024, 5, 6), [row("Z", 1.0)]), (dt.datetime(2024, 5, 7), [row("A", 1.0, nan), row("B", 3.0), row("C", 1.0)])]
    snapshots = [
        spark.createDataFrame(rows, REPORT_SCHEMA).selectExpr("*", f"timestamp_ntz'{at}' as written_at") for at, rows in runs
    ]
    found = history.snapshot_vs_warehouse(snapshots[0].union(snapshots[1]), held).collect()
    assert sorted((r.ISIN, r.status) for r in found) == [("B", "different"), ("C", "missing")]


def test_delivery_states(spark):
    listing = [("d/a.csv", 9), ("d/b.csv", 9), ("d/c.csv", 9), ("d/e.csv.gz", 9), ("d/f.csv.gz", 9)]
    found = objects.delivery_reconciliation(
        spark.createDataFrame(listing, "object_key string, size_bytes long"),
        spark.createDataFrame([("d/a.csv",), ("d/a.csv",), ("d/e.csv.gz",), ("d/x.csv",)], "source_key string"),
        spark.createDataFrame([("d/b.csv", 1, "h"), ("d/b.csv", 2, "v"), ("d/c.csv", 1, "h")], "object_key string, line_no int, line string"),
    )
    assert {r.object_key[2:]: (r.n_bars, r.n_raw_lines, r.state) for r in found.collect()} == {
        "a.csv": (2, 0, "loaded"),
        "b.csv": (0, 1, "pending"),
        "c.csv": (0, 0, "no_bars"),
        "e.csv.gz": (1, 0, "misread"),
        "f.csv.gz": (0, 0, "skipped"),
        "x.csv": (1, 0, "unlisted"),
    }
