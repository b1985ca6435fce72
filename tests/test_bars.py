"""De-duplicating bars: equal rows meet before they are aggregated, so no task keeps the rows of a whole split."""

import pytest

from closingbell.config import STORED_BAR_SCHEMA
from closingbell.operators import bars as bar_ops
from closingbell.operators.bars import dedupe_redelivered, drop_exact_duplicates


@pytest.mark.parametrize("method", [drop_exact_duplicates, dedupe_redelivered])
def test_rows_are_dealt_out_once_and_before_any_aggregate(spark, method):
    empty = tuple(None for _ in STORED_BAR_SCHEMA.names)
    price = STORED_BAR_SCHEMA.names.index("StartPrice")
    rows = [(*empty[:price], value, *empty[price + 1 :]) for value in (0.0, -0.0, float("nan"), float("nan"), 1.0)]
    found = method(spark.createDataFrame(rows, STORED_BAR_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") > plan.rindex("Aggregate")
    assert found.count() == 3


def test_redelivered_bars_are_sorted_once(spark):
    bars = spark.createDataFrame([], STORED_BAR_SCHEMA)
    plan = dedupe_redelivered(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("method", [drop_exact_duplicates, dedupe_redelivered])
def test_more_bars_are_shared_by_more_tasks(spark, monkeypatch, method):
    monkeypatch.setattr(bar_ops, "BARS_PER_TASK", 10)
    number = STORED_BAR_SCHEMA.names.index("SecurityID")
    rows = [tuple(i % 150 if at == number else None for at in range(len(STORED_BAR_SCHEMA))) for i in range(300)]
    found = method(spark.createDataFrame(rows, STORED_BAR_SCHEMA), n_bars=len(rows))
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 150
