"""The daily report against a brute-force Python version on random small inputs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from closingbell.operators import report as rpt

DDL = (
    "ISIN string, Mnemonic string, Date date, Time string, StartPrice double, "
    "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint"
)
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
FIRST = DAYS[1]

price = st.one_of(
    st.sampled_from([0.0, 1.0, 0.125, 0.575, 1.015, 2.5, -1.0]),
    st.floats(min_value=-5, max_value=500, allow_nan=False, allow_infinity=False),
    st.just(float("nan")),
    st.none(),
)
bar = st.tuples(
    st.sampled_from(["A", "B", "b", "A "]),
    st.one_of(st.just("M"), st.none()),
    st.sampled_from(DAYS),
    st.sampled_from(["09:00", "09:00", "10:30", "8:00", "17:29"]),
    price,
    price,
    price,
    price,
    st.one_of(st.integers(min_value=-10, max_value=1000), st.none()),
)


def _present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def _round(x):
    if x is None:
        return None
    return round(x * 100) / 100 + 0.0


def brute_force(rows):
    groups = {}
    for r in rows:
        if all(_present(v) for v in r):
            groups.setdefault((r[0], r[2]), []).append(r)
    daily = {}
    for key, bars in groups.items():
        ordered = sorted(bars, key=lambda b: (b[3], b[4]))
        daily[key] = (
            ordered[0][4],
            ordered[-1][4],
            min(b[6] for b in bars),
            max(b[7] for b in bars),
            sum(b[8] for b in bars),
        )
    out = []
    for (isin, day), (op, cl, mn, mx, vol) in daily.items():
        earlier = [d for (i, d) in daily if i == isin and d < day]
        prev = daily[(isin, max(earlier))][0] if earlier else None
        change = (op - prev) / prev * 100 if prev not in (None, 0.0) else None
        if day >= FIRST:
            out.append((isin, day, _round(op), _round(cl), _round(mn), _round(mx), vol, _round(change)))
    return sorted(out, key=repr)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=0, max_size=25))
def test_report_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, DDL).repartition(3)
    got = sorted((tuple(r) for r in rpt.daily_report(df, FIRST).collect()), key=repr)
    assert got == brute_force(rows)


field_text = st.text(alphabet=st.sampled_from(list('ab ,;"\'ÄßNA0.9-')), max_size=8)


ledger_day = st.integers(min_value=0, max_value=20).map(lambda i: dt.date(2024, 3, 1) + dt.timedelta(days=i))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.one_of(st.none(), st.lists(ledger_day, max_size=15)), ledger_day, ledger_day)
def test_pending_window_matches_a_python_model(spark, ledger_days, start, today):
    from closingbell.plans import ledger as L

    ledger = None
    if ledger_days is not None:
        ledger = spark.createDataFrame(
            [(d.isoformat(), "2024-03-01 00:00:00") for d in ledger_days],
            "source_date string, datetime_of_processing string",
        )
    first, read = L.pending_window(spark, ledger, start, today).first()
    recorded = sorted(r.source_date for r in L.dates_to_record(L.pending_window(spark, ledger, start, today)).collect())

    def days(a, b):
        return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]

    if ledger_days is None:
        want_first, want_read = start, days(start - dt.timedelta(days=1), today)
    else:
        missing = [d for d in days(start, today) if d not in set(ledger_days)]
        if missing:
            want_first, want_read = missing[0], days(missing[0] - dt.timedelta(days=1), today)
        else:
            want_first, want_read = dt.date(2200, 1, 1), []
    assert (first, list(read)) == (want_first, want_read)
    assert recorded == [d for d in want_read if d >= want_first]


number_text = st.one_of(
    st.from_regex(r"\A[ +-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\Z"),
    st.sampled_from(["1d", "Infinity", "NaN", "12,5", " 7 ", "0x10", "", "."]),
)


report_row = st.tuples(
    st.sampled_from(["A", "B"]),
    st.sampled_from(DAYS[:3]),
    st.sampled_from([1.0, 2.5]),
    st.just(1.0),
    st.just(1.0),
    st.just(1.0),
    st.integers(min_value=0, max_value=3),
    st.sampled_from([None, 0.5, float("nan"), float("inf")]),
)


def _key_of(rows):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
