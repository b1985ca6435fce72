"""Market analyses, revisions and trade surveillance on small made-up rows, by hand or against plain versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from closingbell.operators import market
from closingbell.operators.revisions import report_revisions
from closingbell.operators.trade_surveillance import off_market_trades

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90) if i % 7 < 5]
SCHEMA = (
    "ISIN string, Mnemonic string, SecurityDesc string, SecurityType string, Currency string, SecurityID long, Date date,"
    " Time string, StartPrice double, MaxPrice double, MinPrice double, EndPrice double, TradedVolume long,"
    " NumberOfTrades int, source_key string, delivered_at timestamp_ntz"
)


def bar(isin, day, price, time="09:00", delivered=dt.datetime(2024, 1, 1), volume=10, low=None, high=None):
    values = (price, high or price, low or price, price)
    return (isin, "SYM", "name", "type", "EUR", 1, day, time, *values, volume, 1, "key", delivered)


def bars_of(spark, prices):
    """One bar per price; ``prices`` maps an instrument to its prices by day."""
    rows = [bar(isin, day, price) for isin, by_day in prices.items() for day, price in by_day.items()]
    return spark.createDataFrame(rows, SCHEMA)


def random_prices(seed, n):
    """Prices that wander with gaps; the last instruments never change or trade on few days."""
    rnd = random.Random(seed)
    out = {}
    for i in range(n):
        price, out[f"I{i:02}"] = 100.0, {}
        for day in DAYS[: 15 if i == n - 1 else None]:
            price *= 1 if i == n - 2 else math.exp(rnd.gauss(0, 0.02))
            if rnd.random() < 0.9:
                out[f"I{i:02}"][day] = round(price, 4)
    out["twin"] = {day: 2 * price for day, price in out["I00"].items()}
    return out


def test_index_follows_members_only(spark):
    a, b, c, d = DAYS[:4]
    prices = {"A": {a: 10.0, b: 20.0, d: 30.0}, "B": {a: 10.0, b: 5.0, c: 5.0}, "C": {c: 7.0, d: 14.0}, "D": {b: 0.0}}
    got = [tuple(r) for r in market.market_index(bars_of(spark, prices)).orderBy("Date").collect()]
    assert got == [
        (a, 0, None, 100.0),
        (b, 2, pytest.approx(0), pytest.approx(100)),
        (c, 1, pytest.approx(0), pytest.approx(100)),
        (d, 1, pytest.approx(1), pytest.approx(200)),
    ]
    assert market.market_index(bars_of(spark, prices).limit(0)).count() == 0


def test_indicators_equal_the_plain_version(spark):
    prices = random_prices(3, 5)
    got = defaultdict(list)
    for r in market.technical_indicators(bars_of(spark, prices)).orderBy("ISIN", "Date").collect():
        got[r.ISIN].append(tuple(r)[1:])
    for isin, by_day in prices.items():
        series, ema = sorted(by_day.items()), None
        gains = losses = 0.0
        for i, (day, price) in enumerate(series):
            ema = price if i == 0 else ema + (price - ema) * 2 / 21
            change = price - series[i - 1][1] if i else 0.0
            if i <= 14:
                gains, losses = gains + max(change, 0) / 14, losses + max(-change, 0) / 14
            else:
                gains, losses = (13 * gains + max(change, 0)) / 14, (13 * losses + max(-change, 0)) / 14
            rsi = pytest.approx(100 * gains / (gains + losses)) if i >= 14 and gains + losses else None
            sma = pytest.approx(sum(p for _, p in series[i - 19 : i + 1]) / 20) if i >= 19 else None
            assert got[isin][i] == (day, price, sma, pytest.approx(ema), rsi)


def test_similar_instruments_equal_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(market, "BLOCK", 6)  # several blocks
    prices = random_prices(4, 16)
    returns = {}
    for isin, by_day in prices.items():
        pairs = [(day, before) for before, day in zip(DAYS, DAYS[1:]) if day in by_day and before in by_day]
        returns[isin] = {day: math.log(by_day[day] / by_day[before]) for day, before in pairs}
    expected = {}
    for isin, mine in returns.items():
        found = []
        for peer, theirs in returns.items():
            common = sorted(mine.keys() & theirs.keys())
            x, y = [mine[d] for d in common], [theirs[d] for d in common]
            if peer != isin and len(common) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), peer, len(common)))
        for rank, (negative, peer, n) in enumerate(sorted(found)[:10], 1):
            expected[isin, rank] = peer, -negative, n
    rows = market.similar_instruments(bars_of(spark, prices)).collect()
    got = {(r.ISIN, r["rank"]): (r.peer_isin, round(r.correlation, 6), r.n_common) for r in rows}
    assert got == expected and got["I00", 1][:2] == ("twin", 1.0) and len(got) == len(rows) == 150
    assert market.similar_instruments(bars_of(spark, prices).limit(0)).count() == 0


def test_revisions_keep_what_was_known(spark):
    day, first, second, third = dt.date(2024, 5, 6), *(dt.datetime(2024, 5, d, 20) for d in (6, 8, 9))
    rows = [
        bar("A", day, 10.004, "09:00", first, low=9.0, high=11.0),
        bar("A", day, 12.0, "10:00", first),
        bar("A", day, 11.0, "09:30", second, volume=0),  # changes nothing
        bar("A", day, 13.0, "11:00", third, volume=5),
        bar("B", day, 1.0, "09:00", third),
        bar("B", day, float("nan"), "08:00", third),
    ]
    got = sorted(tuple(r) for r in report_revisions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [
        ("A", day, dt.date(2024, 5, 6), dt.date(2024, 5, 8), 10.0, 12.0, 9.0, 12.0, 20),
        ("A", day, dt.date(2024, 5, 9), None, 10.0, 13.0, 9.0, 13.0, 25),
        ("B", day, dt.date(2024, 5, 9), None, 1.0, 1.0, 1.0, 1.0, 10),
    ]


def test_trades_are_judged_by_the_minute_before(spark):
    day = dt.date(2024, 5, 6)
    bars = [
        bar("A", day, 10.0, "09:00", low=9.0, high=11.0),
        bar("A", day, 10.0, "09:00", low=9.5, high=12.0),
        bar("A", day, 10.0, "09:02", low=20.0, high=19.0),  # no range
        bar("A", day, 50.0, "09:03"),
        bar("B", day, 10.0, "09:00"),
    ]
    trades = [
        (1, "A", 9, 0, 90.0),  # nothing earlier
        (2, "A", 9, 1, 12.2),  # within the tolerance
        (3, "A", 9, 1, 15.0),
        (3, "A", 9, 1, 15.0),  # reported again
        (4, "A", 9, 3, 4.5),
        (5, "A", 9, 4, 12.0),
        (6, "B", 8, 59, 1.0),
    ]
    rows = [(i, isin, None, dt.datetime(2024, 5, 6, h, m, 30), price, 1) for i, isin, h, m, price in trades]
    table = spark.createDataFrame(
        rows, "trade_id long, ISIN string, TradingSegment string, traded_at timestamp_ntz, price double, volume long"
    )
    found = off_market_trades(table, spark.createDataFrame(bars, SCHEMA)).orderBy("trade_id").collect()
    assert [(r.trade_id, r.reference_time, r.reference_low, r.reference_high, r.deviation) for r in found] == [
        (3, "09:00", 9.0, 12.0, 0.25),
        (4, "09:00", 9.0, 12.0, -0.5),
        (5, "09:03", 50.0, 50.0, -0.76),
    ]
