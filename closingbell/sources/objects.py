"""The object store's listing: prefix listing and classification of stored objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import key_date

CATEGORY_EMPTY = "empty"
CATEGORY_HIDDEN = "hidden"
CATEGORY_NOT_CSV = "not_csv"
CATEGORY_CSV = "csv"


def list_files(listing: DataFrame, prefix: str) -> DataFrame:
    """Keys of every listed object that starts with ``prefix`` (plain, case-sensitive).

    No extension or name filter: empty objects, temporary uploads, markers and
    archives are listed too. ``startswith`` is pushed into the Parquet scan
    of a stored listing.
    """
    return listing.where(F.col("object_key").startswith(prefix)).select("object_key")


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """A listing table (object_key, size_bytes, last_modified) of the files under ``root``.

    Uses the binary-file source with only path, length and modification time
    selected, so no file content is read and the listing runs in parallel.
    Spark's file index does not list names starting with '_' or '.', nor
    zero-byte files; a listing exported from the object store keeps them.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    base = root.rstrip("/").split("://")[-1]
    key = F.substring(F.col("path"), F.instr(F.col("path"), base + "/") + F.lit(len(base) + 1), 1 << 20)
    return files.select(
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def object_category(key, size):
    """'empty', 'hidden', 'not_csv' or 'csv', the first that applies."""
    name = F.substring_index(key, "/", -1)
    return (
        F.when(size == 0, F.lit(CATEGORY_EMPTY))
        .when(name.startswith("_") | name.startswith("."), F.lit(CATEGORY_HIDDEN))
        .when(~name.endswith(".csv"), F.lit(CATEGORY_NOT_CSV))
        .otherwise(F.lit(CATEGORY_CSV))
    )


def object_listing_audit(listing: DataFrame) -> DataFrame:
    """Classify every listed object as a readable bar file or something a scan skips."""
    key = F.col("object_key")
    return listing.select(
        key,
        F.substring_index(key, "/", -1).alias("name"),
        object_category(key, F.col("size_bytes")).alias("category"),
        key_date(key).alias("delivery_date"),
        "size_bytes",
    )


def readable_bar_files(listing: DataFrame) -> DataFrame:
    """Listed objects of category 'csv', with their delivery date."""
    return object_listing_audit(listing).where(F.col("category") == CATEGORY_CSV)


def delivery_reconciliation(listing: DataFrame, bars: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of every delivered file: loaded, pending, skipped, misread, unlisted or without bars.

    The three tables are reduced to a few counts per file in each task before
    they meet, so a file of any size costs a few rows.
    """
    none = F.lit(0).cast("long")
    category = object_category(F.col("object_key"), F.col("size_bytes"))
    listed = listing.select("object_key", "size_bytes", category.alias("category"), none.alias("bar"), none.alias("raw"))
    loaded = bars.select(F.col("source_key").alias("object_key"), F.lit(1).cast("long").alias("bar"))
    is_body = (F.col("line_no") > 1) & (F.col("line") != "")
    delivered = lines.select("object_key", is_body.cast("long").alias("raw"))
    files = (
        listed.unionByName(loaded, allowMissingColumns=True)
        .unionByName(delivered, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.coalesce(F.sum("bar"), none).alias("n_bars"),
            F.coalesce(F.sum("raw"), none).alias("n_raw_lines"),
            F.max("category").alias("category"),
        )
    )
    state = (
        F.when(F.col("category").isNull(), "unlisted")
        .when((F.col("n_bars") > 0) & (F.col("category") != CATEGORY_CSV), "misread")
        .when(F.col("n_bars") > 0, "loaded")
        .when(F.col("category") != CATEGORY_CSV, "skipped")
        .when(F.col("n_raw_lines") > 0, "pending")
        .otherwise("no_bars")
    )
    return files.select("object_key", "size_bytes", "n_bars", "n_raw_lines", state.alias("state"))
