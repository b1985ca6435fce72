"""Reading named tables from a folder of Parquet tables, and the shared work folder."""

from __future__ import annotations

import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("price_bars", "bar_objects", "raw_bar_lines", "report_history", "run_ledger")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is ``spark.checkpoint.dir``, else SparkContext's checkpoint folder,
    else a folder in the warehouse, which all executors can reach as well.
    """
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/closingbell_checkpoints"
    )


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for intermediate tables.

    Jobs that must materialize intermediate tables (to cut lineage, or to
    stage the state of a run) write there. The folder name is new on every
    call, so runs never collide and nothing is deleted.
    """
    return f"{checkpoint_base(spark).rstrip('/')}/closingbell/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to shared storage; return the folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark))
    return spark.sparkContext.getCheckpointDir()


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored beside the code of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
