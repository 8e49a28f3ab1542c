"""File streams with fixed schemas.

A feed lands as files in a folder; each micro-batch picks up the oldest files
not yet seen (``maxFilesPerTrigger`` bounds how many). The line feeds carry the
raw text plus its identity (``line_id, file_name, line_no, line``); the typed
behaviour feed carries the ``user_behavior`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The part of a path that names a feed, its hour folder and a file.
FEED_FILE = r"[^/]*/[0-9]{8}/[0-9]{2}/[^/]*\z"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)


def parquet_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines (``line_id, file_name, line_no, line``) as a stream."""
    return parquet_stream(spark, folder, LINE_SCHEMA, files_per_trigger)


def _lines(files: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, line`` from files read whole. Only a newline ends a line."""
    path = F.col("_metadata.file_path")
    name = F.coalesce(F.nullif(F.regexp_extract(path, FEED_FILE, 0), F.lit("")), path)
    ended = F.regexp_replace("value", r"\n\z", "")
    lines = F.when(F.length("value") > 0, F.split(ended, "\n", -1))
    placed = files.select(name.alias("file_name"), F.posexplode(lines).alias("place", "line"))
    number = (F.col("place") + 1).alias("line_no")
    return placed.select(F.xxhash64("file_name", number).alias("line_id"), "file_name", number, "line")


def text_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Plain CSV or log files below ``folder`` (``<folder>/YYYYMMDD/HH/<node>``) as a stream of raw lines.

    file_name is the path from the feed's own folder on, and line_id a hash of it and the line's number. A task reads a
    file whole: only so do lines have numbers, and a byte-order mark stays part of its line. So a file, an hour of one
    node's log, has to fit into a task's memory, and must be below 2 GB.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _lines(reader.text(folder, wholetext=True))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same raw lines as a batch table."""
    return _lines(spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True))


def behavior_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Typed behaviour events as a stream."""
    return parquet_stream(spark, folder, BEHAVIOR_SCHEMA, files_per_trigger)
