"""The warehouse table of published reports: repeats, conflicting versions, restatements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.config import REPORT_COLUMNS, ReportColumns

REPORT = ReportColumns()
KEY = ["ISIN", "Date"]


def dedupe_report_history(history: DataFrame) -> DataFrame:
    """One row per distinct published row; null equals null and NaN equals NaN."""
    return history.select(*REPORT_COLUMNS).distinct()


def report_history_conflicts(history: DataFrame) -> DataFrame:
    """Instrument-days held with two or more different rows.

    Rows are counted per distinct version first (partial aggregation keeps
    reruns' exact repeats local), then versions per instrument-day.
    """
    versions = history.select(*REPORT_COLUMNS).groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("_n").cast(T.LongType()).alias("n_rows"),
            F.min(REPORT.traded_volume).alias("min_volume"),
            F.max(REPORT.traded_volume).alias("max_volume"),
        )
        .where(F.col("n_versions") >= 2)
    )


def report_restatement_diff(history: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare published rows with a recomputation, per instrument-day present in both.

    ``same`` is true when every distinct published row equals the recomputed
    row in all six values (null equals null; NaN and infinity equal only
    themselves, as Spark's null-safe equality does). ``volume_diff`` is the
    recomputed volume minus the largest published one. Both inputs hold
    about one row per instrument-day, so a shuffle join on the key is right.
    """
    values = [c for c in REPORT_COLUMNS if c not in KEY]
    published = dedupe_report_history(history)
    fresh = recomputed.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in values])
    matched = published.join(fresh, KEY)
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in values])
    return matched.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_published"),
        F.bool_and(equal).alias("same"),
        (F.max(f"_new_{REPORT.traded_volume}") - F.max(REPORT.traded_volume)).cast(T.LongType()).alias(
            "volume_diff"
        ),
    )


def snapshot_vs_warehouse(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of the latest run snapshot that the warehouse table lacks ('missing') or holds differently ('different')."""
    latest = snapshots.agg(F.max("written_at")).first()[0]
    published = history.select(*REPORT_COLUMNS)
    absent = snapshots.where(F.col("written_at") == F.lit(latest)).select(*REPORT_COLUMNS).subtract(published)
    days = published.select(*KEY).distinct().withColumn("held", F.lit(True))
    status = F.when(F.col("held"), "different").otherwise("missing")
    return absent.join(days, KEY, "left").select(*REPORT_COLUMNS, status.alias("status"))
