import datetime as dt

import pytest
from closingbell.config import STORED_BAR_SCHEMA
from closingbell.operators import report as rpt

BAR_DDL = (
    "ISIN string, Mnemonic string, Date date, Time string, StartPrice double, "
    "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint"
)


def d(s):
    return dt.date.fromisoformat(s)


def own_bars(spark):
    # Made up for the test: three trading days with a gap before the last, bars not in time order.
    rows = [
        ("2024-05-06", "09:00", 40.0, 41.0, 39.5, 41.2, 100),
        ("2024-05-07", "16:30", 48.25, 49.0, 48.0, 49.1, 5),
        ("2024-05-07", "09:00", 50.0, 48.0, 47.5, 50.5, 10),
        ("2024-05-09", "10:15", 45.0, 44.0, 43.9, 45.3, 7),
        ("2024-05-09", "08:30", 60.0, 45.0, 44.4, 60.6, 3),
    ]
    return spark.createDataFrame([("QZ0000000042", "OWNA", d(day), *rest) for day, *rest in rows], BAR_DDL)


def test_report_worked_out_by_hand(spark):
    out = rpt.order_report(rpt.daily_report(own_bars(spark), "2024-05-07"))
    assert [tuple(r) for r in out.collect()] == [
        # 50 after 40 is a quarter more; the last bar starts at 48.25
        ("QZ0000000042", d("2024-05-07"), 50.0, 48.25, 47.5, 50.5, 15, 25.0),
        # 60 after 50 is a fifth more; the previous day is two days back
        ("QZ0000000042", d("2024-05-09"), 60.0, 45.0, 43.9, 60.6, 10, 20.0),
    ]


def test_rounding_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125, 1), (0.575, 2), (1.015, 3), (-0.001, 4), (float("nan"), 5), (None, 6)], "x double, k int")
    out = {r.k: r.x for r in rpt.round_numeric(df).collect()}
    assert out[1] == 0.12 and out[2] == 0.57 and out[3] == 1.01
    assert str(out[4]) == "0.0"
    assert out[5] != out[5] and out[6] is None


def test_edge_cases(spark):
    rows = [
        # two instruments interleaved, the lag never crosses instruments
        ("A", "M", d("2024-01-01"), "09:00", 10.0, 1.0, 1.0, 1.0, 1),
        ("B", "M", d("2024-01-01"), "09:00", 50.0, 1.0, 1.0, 1.0, 1),
        # the first bar lacks only Mnemonic: dropped, the next one opens
        ("A", None, d("2024-01-02"), "08:00", 99.0, 1.0, 1.0, 1.0, 1),
        ("A", "M", d("2024-01-02"), "09:00", 11.0, 1.0, 1.0, 1.0, 1),
        # two bars at the only time: lower opens, higher closes
        ("B", "M", d("2024-01-02"), "10:00", 55.0, 1.0, 1.0, 1.0, 1),
        ("B", "M", d("2024-01-02"), "10:00", 45.0, 1.0, 1.0, 1.0, 1),
        # a previous open of 0 gives a null change
        ("C", "M", d("2024-01-01"), "09:00", 0.0, 1.0, 1.0, 1.0, 1),
        ("C", "M", d("2024-01-02"), "09:00", 5.0, 1.0, 1.0, 1.0, -3),
        # NaN price makes a bar incomplete
        ("C", "M", d("2024-01-02"), "07:00", 1.0, float("nan"), 1.0, 1.0, 1),
    ]
    bars = spark.createDataFrame(rows, BAR_DDL).repartition(3)
    out = {(r.ISIN, r.Date): r for r in rpt.daily_report(bars, "2024-01-02").collect()}
    assert out[("A", d("2024-01-02"))].opening_price_eur == 11.0
    assert out[("A", d("2024-01-02"))].change_prev_closing_percent == 10.0
    b = out[("B", d("2024-01-02"))]
    assert (b.opening_price_eur, b.closing_price_eur) == (45.0, 55.0)
    assert b.change_prev_closing_percent == -10.0
    c = out[("C", d("2024-01-02"))]
    assert c.change_prev_closing_percent is None and c.daily_traded_volume == -3
    assert len(out) == 3


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], STORED_BAR_SCHEMA)
    out = rpt.daily_report(empty, "2024-01-03")
    assert out.count() == 0
    assert out.columns[-1] == "change_prev_closing_percent"


def test_missing_configured_column_fails(spark):
    bars = own_bars(spark).drop("Mnemonic")
    with pytest.raises(ValueError):
        rpt.project_columns(bars)
