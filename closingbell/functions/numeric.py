"""Column expressions for numbers: presence checks, rounding and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(col: Column, data_type: T.DataType) -> Column:
    """True when the value is not null and, for floating types, not NaN."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def round_half_even(col: Column, decimals: int = 2) -> Column:
    """Round a double to ``decimals`` places, halves to even on the binary value.

    The value is scaled by 10**decimals in double arithmetic, rounded to the
    nearest integer with ties to even (``rint``) and scaled back, so 0.125
    gives 0.12 and 0.575 gives 0.57 (0.575 * 100 is 57.49999... in binary).
    Spark's ``round`` (half up) and ``bround`` (half even on the decimal
    value) both differ. Adding 0.0 turns -0.0 into 0.0. Null, NaN and
    infinities pass through.
    """
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, null when previous is null or 0."""
    return F.when(
        previous.isNotNull() & (previous != F.lit(0.0)),
        (current - previous) / previous * F.lit(100.0),
    )
