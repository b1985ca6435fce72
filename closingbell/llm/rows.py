"""Helpers shared by the text operators: word rules, Arrow columns and places in an order."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from closingbell.tables import ensure_checkpoint_dir, shared_work_dir

#: A word is a run of characters other than space and the controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string in an Arrow column; None for null."""
    return column.cast(pa.large_binary()).to_pylist()


def _count_words(texts: pa.Array) -> pa.Array:
    # On bytes, split() parts at the characters that WORD_PATTERN leaves out.
    return pa.array([len((text or b"").split()) for text in utf8_values(texts)], pa.int64())


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null. Texts are counted in batches, several times faster than by a pattern."""
    return F.arrow_udf(_count_words, T.LongType())(text)


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a number that tells equal rows apart and stays the same when a lost task runs again.

    Rows of Parquet files get it from their place in the file; others are
    first written to shared storage.
    """
    try:
        return rows.withColumn(name, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        folder = shared_work_dir(rows.sparkSession, "rows")
        rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
        return rows.sparkSession.read.parquet(folder)


def numbered(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """Add each row's place in an order, from 0 and without gaps, as column ``name``.

    Rows are sorted by ranges, so each task numbers its own range; only one
    count per range is added up. Equal rows are told apart by a random number,
    which keeps a value that fills much of the table from filling one range.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    spot = F.monotonically_increasing_id().alias("_spot")
    placed = rows.withColumn("_tie", F.rand(1)).orderBy(*order, "_tie").drop("_tie").select("*", spot).checkpoint()
    in_range = F.shiftright("_spot", 33)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = placed.groupBy(in_range.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = ranges.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_spot").bitwiseAND(F.lit((1 << 33) - 1))
    joined = placed.join(F.broadcast(starts), in_range == F.col("_range"))
    return joined.withColumn(name, place).drop("_spot", "_range", "_start")
