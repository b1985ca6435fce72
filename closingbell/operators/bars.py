"""Cleaning delivered bars: validation with a quarantine reason, and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.config import BAR_COLUMNS, STORED_BAR_COLUMNS, SourceColumns
from closingbell.operators.report import complete_condition

SOURCE = SourceColumns()
PRICE_COLUMNS = ("StartPrice", "MaxPrice", "MinPrice", "EndPrice")
BARS_PER_TASK = 250_000  # as many as a task sorts in some 100 MB

# Validation rules in the order they are checked; a bar gets the first it breaks.
RULE_MISSING_VALUE = "missing_value"
RULE_MIN_ABOVE_MAX = "min_above_max"
RULE_NEGATIVE_VOLUME = "negative_volume"
RULE_NEGATIVE_PRICE = "negative_price"


def with_rejection_reason(bars: DataFrame, source: SourceColumns = SOURCE) -> DataFrame:
    """All bar columns plus ``reason``: the first validation rule broken, else null.

    Rules in order: a configured column missing (null or NaN); MinPrice above
    MaxPrice; negative TradedVolume; any negative price. Zero prices pass.
    The check is a projection, so it runs inside the scan's stage.
    """
    negative_price = None
    for c in PRICE_COLUMNS:
        cond = F.col(c) < F.lit(0.0)
        negative_price = cond if negative_price is None else negative_price | cond
    reason = (
        F.when(~complete_condition(bars, source.projected), F.lit(RULE_MISSING_VALUE))
        .when(F.col("MinPrice") > F.col("MaxPrice"), F.lit(RULE_MIN_ABOVE_MAX))
        .when(F.col("TradedVolume") < F.lit(0), F.lit(RULE_NEGATIVE_VOLUME))
        .when(negative_price, F.lit(RULE_NEGATIVE_PRICE))
    )
    return bars.withColumn("reason", reason)


def split_valid(bars: DataFrame, source: SourceColumns = SOURCE) -> tuple[DataFrame, DataFrame]:
    """(good bars without ``reason``, rejected bars with ``reason``)."""
    checked = with_rejection_reason(bars, source)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def dealt_out(bars: DataFrame, columns: list[str], n_bars: int = 0) -> DataFrame:
    """The bars, those equal in ``columns`` in one partition.

    Spark's number of shuffle partitions is fixed, so their size grows with the
    table. With ``n_bars``, the number of bars, there are more of them if each would
    hold over ``BARS_PER_TASK``.

    Fractions are left out: grouping changes them (-0.0 to 0.0), and would deal
    the rows out a second time.
    """
    exact = [f.name for f in bars.select(*columns).schema if not isinstance(f.dataType, T.FractionalType)]
    if not exact:
        return bars
    needed = -(-n_bars // BARS_PER_TASK)
    if needed > int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return bars.repartition(needed, *exact)
    return bars.repartition(*exact)


def drop_exact_duplicates(bars: DataFrame, n_bars: int = 0) -> DataFrame:
    """One row per distinct bar over all columns; null equals null.

    Rows that differ in any column, even only in source_key or delivered_at,
    are all kept. Few bars repeat, so the rows are dealt out first: a task then
    holds the distinct rows of one small partition, not those of a whole split.
    ``n_bars``, if known, keeps partitions small in large tables too.
    """
    return dealt_out(bars, bars.columns, n_bars).distinct()


def dedupe_redelivered(bars: DataFrame, bar_columns: list[str] | None = None, n_bars: int = 0) -> DataFrame:
    """Keep the first delivery of every bar that was sent more than once.

    Bars are equal when all bar columns (everything but source_key and
    delivered_at) are equal, nulls equal. The kept copy has the earliest
    delivered_at, ties to the smallest source_key. Computed as an aggregate
    (min of the struct (delivered_at, source_key)), so no group is ever
    collected. Few bars are copies, so the rows are dealt out first: a task
    then sorts one small partition, not a whole split. ``n_bars``, if known, keeps
    partitions small in large tables too.
    """
    bar_columns = bar_columns or BAR_COLUMNS
    fractions = [f.name for f in bars.select(*bar_columns).schema if isinstance(f.dataType, T.FractionalType)]
    # Rows grouped by fractions are sorted twice, and a task holds both copies; by their texts, once.
    # Grouping treats nulls as equal. Adding 0.0 makes 0.0 of -0.0, which equals it.
    values = {c: F.col(c) + F.lit(0.0) for c in fractions}
    keys = [values[c].cast("string").alias(f"_{c}") if c in values else F.col(c) for c in bar_columns]
    copy = F.struct("delivered_at", "source_key", *[value.alias(c) for c, value in values.items()])
    first = dealt_out(bars, bar_columns, n_bars).groupBy(*keys).agg(F.min(copy).alias("_first"))
    return first.select(*[F.col(f"_first.{c}" if c not in bar_columns or c in values else c) for c in STORED_BAR_COLUMNS])
