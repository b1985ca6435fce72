"""Reports on a handful of made-up bars, with results worked out by hand."""

import datetime as dt

import pytest

from closingbell.config import REPORT_SCHEMA, STORED_BAR_SCHEMA
from closingbell.operators import analytics, history
from closingbell.operators.report import daily_report, daily_values
from closingbell.plans import ledger as ledger_ops

# A Monday, the days after it, and the next Monday.
MON, TUE, WED, FRI, NEXT = (dt.date(2024, 5, d) for d in (6, 7, 8, 10, 13))


@pytest.fixture(scope="module")
def bars(spark):
    """Each bar's range reaches 1 below and above its price."""

    def bar(isin, day, time, price, volume, symbol="S1", end=1.0, file_day=None):
        key = f"{file_day or day}/bars.csv"
        delivered = dt.datetime.combine(file_day or day, dt.time(17))
        prices = (price, price + 1, price - 1, end)
        return (isin, symbol, "name", "type", "EUR", 1, day, time, *prices, volume, 1, key, delivered)

    rows = [
        bar("A", MON, "09:00", 10.0, 10),
        bar("A", MON, "10:30", 12.0, 20),
        bar("A", MON, "10:30", 11.0, 5, file_day=WED),
        bar("A", TUE, "09:00", 15.0, 30),
        bar("A", NEXT, "09:00", 9.0, 40),
        bar("B", MON, "09:00", 100.0, 100),
        bar("B", WED, "09:00", 110.0, 1, symbol="S2", end=None),
        bar("B", FRI, "09:00", 100.0, 0, symbol="S2"),
    ]
    return spark.createDataFrame(rows, STORED_BAR_SCHEMA).repartition(3)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_hours_and_weeks(bars):
    assert set(rows_of(analytics.hourly_ohlcv(bars))) == {
        ("A", MON, 10, 11.0, 12.0, 10.0, 13.0, 25, 2),
        ("A", MON, 9, 10.0, 10.0, 9.0, 11.0, 10, 1),
        ("A", NEXT, 9, 9.0, 9.0, 8.0, 10.0, 40, 1),
        ("A", TUE, 9, 15.0, 15.0, 14.0, 16.0, 30, 1),
        ("B", FRI, 9, 100.0, 100.0, 99.0, 101.0, 0, 1),
        ("B", MON, 9, 100.0, 100.0, 99.0, 101.0, 100, 1),
    }
    assert rows_of(analytics.weekly_rollup_from_bars(bars)) == [
        ("A", NEXT, 9.0, 9.0, 8.0, 10.0, 40, 1),
        ("A", MON, 10.0, 15.0, 9.0, 16.0, 65, 2),
        ("B", MON, 100.0, 100.0, 99.0, 101.0, 100, 2),
    ]


def test_coverage_gaps_symbols_and_late_files(bars):
    assert rows_of(analytics.instrument_coverage(bars)) == [("A", MON, NEXT, 3, 5, 0), ("B", MON, FRI, 3, 3, 1)]
    assert set(rows_of(analytics.instrument_trading_gaps(bars))) == {("A", WED), ("A", FRI), ("B", TUE)}
    assert rows_of(analytics.mnemonic_conflicts(bars)) == [("S1", 2, ["A", "B"])]
    late = {row[0]: row[1:] for row in rows_of(analytics.late_arrival_summary(bars))}
    assert late == {MON: (4, 1, 2), TUE: (1, 0, 0), WED: (1, 0, 0), FRI: (1, 0, 0), NEXT: (1, 0, 0)}


def test_market_days(bars):
    report = daily_report(bars, MON)
    summary = {row[0]: row[1:] for row in rows_of(analytics.daily_market_summary(report))}
    assert summary == {
        MON: (2, 135, 0, 0, 0, 2),
        TUE: (1, 30, 1, 0, 0, 0),
        FRI: (1, 0, 0, 0, 1, 0),
        NEXT: (1, 40, 0, 1, 0, 0),
    }
    movers = {row[:3]: row[3:] for row in rows_of(analytics.top_movers(report))}
    assert movers == {(TUE, 1, "A"): (50.0, 15.0), (FRI, 1, "B"): (0.0, 100.0), (NEXT, 1, "A"): (-40.0, 9.0)}
    traded = {row[:3]: row[3:] for row in rows_of(analytics.most_traded(report))}
    assert traded == {
        (MON, 1, "B"): (100, 100 / 135),
        (MON, 2, "A"): (35, 35 / 135),
        (TUE, 1, "A"): (30, 1.0),
        (FRI, 1, "B"): (0, None),
        (NEXT, 1, "A"): (40, 1.0),
    }


def test_ties_go_to_the_smaller_instrument(spark):
    rows = [(isin, MON, 1.0, 1.0, 1.0, 1.0, 5, 2.0) for isin in "CAB"]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    assert [r[:3] for r in rows_of(analytics.top_movers(report, 2))] == [(MON, 1, "A"), (MON, 2, "B")]
    assert [r[:3] for r in rows_of(analytics.most_traded(report, 2))] == [(MON, 1, "A"), (MON, 2, "B")]


def test_changes_of_the_close_and_of_volume(spark, bars):
    changes = {row[:2]: row[2:] for row in rows_of(analytics.close_to_close_change(daily_values(bars), TUE))}
    assert changes == {
        ("A", TUE): (15.0, 12.0, 25.0),
        ("A", NEXT): (9.0, 15.0, -40.0),
        ("B", FRI): (100.0, 100.0, 0.0),
    }
    volumes = {"D": [10, 10, 10, 10, 10, 31, 30], "E": [1, 1, 1, 1, 90]}  # E has too short a history
    rows = [(isin, MON + dt.timedelta(days=i), v) for isin, vs in volumes.items() for i, v in enumerate(vs)]
    daily = spark.createDataFrame(rows, "ISIN string, Date date, daily_traded_volume long")
    assert rows_of(analytics.volume_anomalies(daily, MON)) == [("D", MON + dt.timedelta(days=5), 31, 10.0, 3.1)]


def test_conflicts_and_restatements(spark, bars):
    row = ("A", MON, 10.0, 12.0, 9.0, 13.0)
    other = ("B", MON, 100.0, 100.0, 99.0, 101.0, 100, None)
    published = spark.createDataFrame([(*row, 35, None), (*row, 35, None), (*row, 40, None), other, other], REPORT_SCHEMA)
    assert rows_of(history.report_history_conflicts(published)) == [("A", MON, 2, 3, 35, 40)]
    compared = history.report_restatement_diff(published, daily_report(bars, MON))
    assert rows_of(compared) == [("A", MON, 2, False, -5), ("B", MON, 1, True, 0)]


def test_ledger_repairs(spark, bars):
    stamps = [(str(MON), f"{MON} 18:00:00"), (str(TUE), f"{TUE} 18:00:00")]
    ledger = spark.createDataFrame(stamps, "source_date string, datetime_of_processing string")
    # A's late bar of Monday changes Monday's report, and Tuesday's change against it.
    assert rows_of(ledger_ops.ledger_repair_plan(ledger, bars)) == [(MON, 1, 0), (TUE, 0, 1)]
    again = ledger.unionByName(spark.createDataFrame([(str(MON), f"{WED} 06:00:00")], ledger.schema))
    first, last = dt.datetime(2024, 5, 6, 18), dt.datetime(2024, 5, 8, 6)
    assert [tuple(r)[1:] for r in ledger_ops.ledger_duplicates(again).collect()] == [(2, first, last)]
