"""Replay-safe table sinks for ``foreachBatch``.

A micro-batch that is replayed after a failure carries the same rows and the
same number.  Each sink therefore writes batch ``n`` of a query into its own
folder ``writer=<query>/batch_id=n`` and records a commit marker; a replay of a
committed batch is skipped, so it neither duplicates nor re-stamps rows.
Several queries may append to one table.  Readers see the union of the
committed batch folders only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickstream.schemas import NEWS_CORRELATED, STATISTICAL_ANOMALY

#: The writers of alerts, by the type of alert that they write.
DETECTORS = (NEWS_CORRELATED, STATISTICAL_ANOMALY)

BATCH_COL = "batch_id"
WRITER_COL = "writer"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder in one step, so that readers see all of it or nothing; returns False when there is none."""
    fs, found = _fs_path(spark, source)
    if not fs.exists(found):
        return False
    _, place = _fs_path(spark, target)
    fs.mkdirs(place.getParent())
    if not fs.rename(found, place):
        raise OSError(f"could not move {source} to {target}")
    return True


def query_name(spark: SparkSession, checkpoint: str) -> str:
    """The identity of the streaming query with this checkpoint: it outlives restarts and is new with a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def batch_folder(path: str, batch_id: int, writer: str = "job") -> str:
    return f"{path.rstrip('/')}/{WRITER_COL}={writer}/{BATCH_COL}={batch_id}"


def is_committed(spark: SparkSession, path: str, batch_id: int, writer: str = "job") -> bool:
    """True when the writer's batch ``batch_id`` was fully written (its success marker exists)."""
    return path_exists(spark, f"{batch_folder(path, batch_id, writer)}/_SUCCESS")


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of all committed batches."""
    fs, pattern = _fs_path(spark, f"{path.rstrip('/')}/{WRITER_COL}=*/{BATCH_COL}=*/_SUCCESS")
    return [marker.getPath().getParent().toString() for marker in fs.globStatus(pattern) or []]


def write_batch(df: DataFrame, path: str, batch_id: int, skip_empty: bool = False, writer: str = "job") -> bool:
    """Write one micro-batch of ``writer`` as its own folder; returns False when nothing was written.

    A committed batch is not written again.  A partial earlier attempt (no
    success marker) is overwritten.  With ``skip_empty`` an empty batch
    writes nothing.
    """
    spark = df.sparkSession
    if is_committed(spark, path, batch_id, writer):
        return False
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id, writer))
    return True


def read_batches(spark: SparkSession, path: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
    """The committed batches of a table (or those in ``folders``), with ``writer`` and ``batch_id``; empty when none exist."""
    full = StructType([*schema.fields, StructField(WRITER_COL, StringType()), StructField(BATCH_COL, LongType())])
    folders = committed_folders(spark, path) if folders is None else folders
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def read_table_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an append table, without the columns of the batches."""
    return read_batches(spark, path, schema).drop(WRITER_COL, BATCH_COL)


def with_alert_ids(alerts: DataFrame, path: str, detector: str) -> DataFrame:
    """Number the rows of one batch of ``detector`` with ``alert_id``, above all alerts committed to the table at ``path``.

    Each detector has its own numbers, those with its remainder, so detectors
    that write at the same time never give equal ones.  The numbers leave gaps.
    """
    parts, step = 1024, len(DETECTORS)
    held = read_table_rows(alerts.sparkSession, path, StructType([StructField("alert_id", LongType())]))
    first = ((held.agg(F.max("alert_id")).first()[0] or 0) // step + 1) * step + DETECTORS.index(detector)
    place = F.monotonically_increasing_id()  # the partition's number above 33 bits for the row in it
    part, row = F.shiftright(place, 33), place.bitwiseAND((1 << 33) - 1)
    return alerts.coalesce(parts).withColumn("alert_id", F.lit(first) + (row * parts + part) * step)


def staging_overwrite(batch: DataFrame, path: str) -> DataFrame:
    """Replace the staging table at ``path`` with ``batch`` and return the staged rows.

    Reading back the staged files gives later steps (a merge statement, a
    second write) one fixed copy of the batch instead of re-running its plan.
    """
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def stamp(df: DataFrame, column: str = "updated_at") -> DataFrame:
    """Set ``column`` to the write time of this batch (one value for every row)."""
    return df.withColumn(column, F.current_timestamp())
