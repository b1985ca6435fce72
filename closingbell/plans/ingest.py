"""Ingesting newly landed CSV deliveries, each file exactly once across runs.

A run takes the store's listing and the delivered lines, keeps readable CSV
objects (not empty, not hidden, ending in ``.csv``) that have not been
ingested yet, parses every line by its file's header, and writes:

* every line, parsed once, to ``lines/run=<run id>``: good ones as typed bars in
  its folder ``rejected=false``, the others with their text and reason in
  ``rejected=true``;
* last, the ingested object keys to ``ingested/run=<run id>``: the commit.

Readers only see the output of committed runs, so a run that stops midway
leaves nothing visible and its files are picked up again by the next run:
no line is lost and none is ingested twice. Every step is a join or a
projection over the listing and the lines; nothing is collected.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from closingbell.sources.bar_store import SCANNED_BAR_SCHEMA
from closingbell.sources.delivered_csv import checked_lines
from closingbell.sources.objects import readable_bar_files

CHECKED_SCHEMA = T.StructType(
    SCANNED_BAR_SCHEMA.fields
    + [
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)
INGESTED_SCHEMA = T.StructType([T.StructField("object_key", T.StringType())])


@dataclass(frozen=True)
class IngestLocations:
    """Folders of the parsed lines and the commit log."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def ingested(self) -> str:
        return f"{self.root}/ingested"


def _read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A run-partitioned folder with its ``run`` column; empty when absent."""
    full = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def committed_runs(spark: SparkSession, loc: IngestLocations) -> DataFrame:
    """Run ids whose commit (the ingested keys) was written: one row per run."""
    return _read_runs(spark, loc.ingested, INGESTED_SCHEMA).select("run").distinct()


def ingested_keys(spark: SparkSession, loc: IngestLocations) -> DataFrame:
    """Object keys already ingested by committed runs."""
    return _read_runs(spark, loc.ingested, INGESTED_SCHEMA).select("object_key")


def _committed_lines(spark: SparkSession, loc: IngestLocations) -> DataFrame:
    return _read_runs(spark, loc.lines, CHECKED_SCHEMA).join(committed_runs(spark, loc), "run", "left_semi")


def ingested_bars(spark: SparkSession, loc: IngestLocations) -> DataFrame:
    """All bars appended by committed runs."""
    return _committed_lines(spark, loc).where("not rejected").select(*SCANNED_BAR_SCHEMA.names)


def quarantined_lines(spark: SparkSession, loc: IngestLocations) -> DataFrame:
    """All lines quarantined by committed runs, with their reason."""
    return _committed_lines(spark, loc).where("rejected").select("object_key", "line_no", "line", "reason")


def ingest_new_files(
    spark: SparkSession,
    listing: DataFrame,
    lines: DataFrame,
    loc: IngestLocations,
    stop_before_commit: bool = False,
) -> str:
    """Ingest every listed readable CSV file not ingested before; returns the run id.

    ``listing`` has object_key and size_bytes; ``lines`` has object_key,
    line_no and line (line 1 is the header). ``stop_before_commit`` ends the
    run after its data is written and before the commit, as a crash there would.
    """
    run = uuid.uuid4().hex
    files = readable_bar_files(listing).select("object_key")
    new_files = files.join(ingested_keys(spark, loc), "object_key", "left_anti")
    new_lines = lines.join(new_files, "object_key", "left_semi")
    rejected = F.col("reason").isNotNull()
    checked = checked_lines(new_lines).select(
        *SCANNED_BAR_SCHEMA.names, F.when(rejected, F.col("line")).alias("line"), "reason", rejected.alias("rejected")
    )
    checked.write.partitionBy("rejected").parquet(f"{loc.lines}/run={run}")
    if stop_before_commit:
        return run
    # The commit: keys of the files whose lines were there, written after their data.
    headers = new_lines.where("line_no = 1").select("object_key").distinct()
    headers.write.parquet(f"{loc.ingested}/run={run}")
    return run
