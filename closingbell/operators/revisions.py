"""What was known when: every state of the daily figures as late bars kept arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.numeric import round_half_even
from closingbell.operators.report import REPORT, SOURCE, complete_condition


def report_revisions(bars: DataFrame) -> DataFrame:
    """The daily figures of each instrument and day, with the period in which they were the known ones.

    ``bars`` also have ``delivered_at``; a bar is known from that calendar day.
    ``known_to`` is null for the current figures. A delivery that changes none
    of them starts no new row.

    Bars are reduced to one row per delivery day before anything is ordered.
    """
    at = F.struct(SOURCE.time, SOURCE.start_price)
    delivered = F.to_date("delivered_at").alias("known_from")
    complete = bars.where(complete_condition(bars, SOURCE.projected))
    arrived = complete.groupBy(SOURCE.isin, SOURCE.date, delivered).agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.min(SOURCE.min_price).alias("low"),
        F.max(SOURCE.max_price).alias("high"),
        F.sum(SOURCE.traded_volume).alias("volume"),
    )
    in_turn = Window.partitionBy(SOURCE.isin, SOURCE.date).orderBy("known_from")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    figures = F.struct(
        round_half_even(F.min("first").over(so_far)[SOURCE.start_price]).alias(REPORT.opening_price),
        round_half_even(F.max("last").over(so_far)[SOURCE.start_price]).alias(REPORT.closing_price),
        round_half_even(F.min("low").over(so_far)).alias(REPORT.minimum_price),
        round_half_even(F.max("high").over(so_far)).alias(REPORT.maximum_price),
        F.sum("volume").over(so_far).alias(REPORT.traded_volume),
    )
    states = arrived.select(SOURCE.isin, SOURCE.date, "known_from", figures.alias("figures"))
    changes = states.withColumn("before", F.lag("figures").over(in_turn)).where(~F.col("figures").eqNullSafe(F.col("before")))
    known_to = F.date_sub(F.lead("known_from").over(in_turn), 1).alias("known_to")
    return changes.select(SOURCE.isin, SOURCE.date, "known_from", known_to, "figures.*")
