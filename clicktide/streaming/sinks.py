"""Idempotent per-batch tables.

``write_batch`` stores one micro-batch's rows under ``<table>/batch_id=N``
with overwrite. ``read_table`` reads every batch of a table back. A replayed
batch rewrites the same folder with the same rows, so downstream readers never
see duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


#: Snapshots that this process wrote and has not removed.
_own_snapshots: set[str] = set()


def write_snapshot(df: DataFrame, table: str, batch_id: int) -> None:
    """:func:`write_batch` for a table of which only the newest batch counts.

    Only the newest batch can be replayed, and it starts from the snapshot
    before it. Older snapshots are removed if this process wrote them.
    """
    write_batch(df, table, batch_id)
    _own_snapshots.add(batch_path(table, batch_id))
    unneeded = batch_path(table, batch_id - 2)
    if unneeded in _own_snapshots:
        _own_snapshots.discard(unneeded)
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(unneeded)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of ``table`` with a ``batch_id`` column; empty if nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not _exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(table)


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Batch ids written to ``table`` so far (from the folder names, without reading data)."""
    if not _exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_before(spark: SparkSession, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The snapshot written by the newest batch before ``batch_id``; empty if none."""
    earlier = [b for b in batch_ids(spark, table) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(table, earlier[-1]))


def latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot of ``table``; empty if none."""
    return latest_before(spark, table, 1 << 62, schema)
