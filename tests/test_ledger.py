"""The ledger: pending windows, appends and schema checks, with an injected today."""

import datetime as dt
import os

import pytest

from closingbell.config import LedgerSchemaError
from closingbell.plans import ledger as L

T = dt.date(2024, 3, 10)


def days(n):
    return T - dt.timedelta(days=n)


def ledger_df(spark, dates, stamp="2024-03-01 10:00:00"):
    return spark.createDataFrame(
        [(d.isoformat(), stamp) for d in dates], "source_date string, datetime_of_processing string"
    )


def window(spark, ledger, start):
    first, read = L.pending_window(spark, ledger, start, T).first()
    return first, list(read)


def span(a, b):
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def test_window_without_ledger(spark):
    assert window(spark, None, days(2)) == (days(2), span(days(3), T))


@pytest.mark.parametrize(
    "start, first, read_from",
    [(1, 1, 2), (4, 2, 3), (7, 7, 8)],
)
def test_window_with_partial_ledger(spark, start, first, read_from):
    ledger = ledger_df(spark, [days(3), days(4)])
    assert window(spark, ledger, days(start)) == (days(first), span(days(read_from), T))


def test_window_when_everything_is_processed(spark):
    ledger = ledger_df(spark, [T, days(1), days(1)])
    assert window(spark, ledger, T) == (dt.date(2200, 1, 1), [])
    assert L.dates_to_record(L.pending_window(spark, ledger, T, T)).count() == 0


def test_window_rejects_a_ledger_with_a_misspelled_column(spark):
    bad = spark.createDataFrame([("2024-03-01", "x")], "source_dat string, datetime_of_processing string")
    with pytest.raises(LedgerSchemaError):
        L.pending_window(spark, bad, days(1), T)


def test_start_after_today_gives_an_empty_window(spark):
    first, read = window(spark, None, T + dt.timedelta(days=3))
    assert read == []
    assert L.missing_dates(spark, ledger_df(spark, []), T + dt.timedelta(days=3), T).count() == 0


def test_dates_to_record_drop_the_lookback_day(spark):
    ledger = ledger_df(spark, [days(3), days(4)])
    w = L.pending_window(spark, ledger, days(4), T)
    got = sorted(r.source_date for r in L.dates_to_record(w).collect())
    assert got == span(days(2), T)


def test_append_creates_keeps_old_rows_and_skips_empty(spark, scratch):
    path = os.path.join(scratch, "ledger")
    stamp = dt.datetime(2024, 3, 10, 18, 0, 0)
    assert not L.append_to_ledger(spark, path, spark.createDataFrame([], "source_date date"), stamp)
    assert L.read_ledger(spark, path) is None
    new = spark.createDataFrame([(dt.date(2024, 2, 14),), (dt.date(2024, 2, 9),)], "source_date date")
    assert L.append_to_ledger(spark, path, new, stamp)
    more = spark.createDataFrame([(dt.date(2024, 3, 4),), (dt.date(2024, 3, 5),)], "source_date date")
    assert L.append_to_ledger(spark, path, more, dt.datetime(2024, 3, 11, 9, 30, 0))
    rows = sorted(tuple(r) for r in L.read_ledger(spark, path).collect())
    assert rows == [
        ("2024-02-09", "2024-03-10 18:00:00"),
        ("2024-02-14", "2024-03-10 18:00:00"),
        ("2024-03-04", "2024-03-11 09:30:00"),
        ("2024-03-05", "2024-03-11 09:30:00"),
    ]


@pytest.mark.parametrize(
    "columns, valid",
    [
        (["source_date", "datetime_of_processing"], True),
        (["datetime_of_processing", "source_date"], True),
        (["source_date"], False),
        (["source_date", "datetime_of_processing", "extra"], False),
        (["source_date", "source_date"], False),
        (["Source_date", "datetime_of_processing"], False),
    ],
)
def test_schema_check(columns, valid):
    assert L.ledger_columns_valid(columns) is valid


def test_parse_ledger_stamps(spark):
    df = ledger_df(spark, [T]).union(
        spark.createDataFrame(
            [(" 2024-03-02 ", "2024-03-03"), ("2024-03-04", "03/04/2024"), ("bad", " 2024-03-05 07:08:09 ")],
            "source_date string, datetime_of_processing string",
        )
    )
    got = [tuple(r) for r in L.parse_ledger(df).collect()]
    assert got == [
        (T, dt.datetime(2024, 3, 1, 10, 0, 0)),
        (dt.date(2024, 3, 2), dt.datetime(2024, 3, 3)),
        (dt.date(2024, 3, 4), None),
        (None, dt.datetime(2024, 3, 5, 7, 8, 9)),
    ]


def test_stamps_are_wall_clock_in_every_session_zone(spark):
    row = spark.createDataFrame([("2024-03-31", "2024-03-31 02:30:00")], "source_date string, datetime_of_processing string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # has no 02:30 on that day
    try:
        assert L.parse_ledger(row).collect()[0][1] == dt.datetime(2024, 3, 31, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
