"""Shared helpers: reading the text tables, keeping input columns aside, writing steps to shared storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.session import fresh_path
from clicktide.sources.tables import read_table

ROW = "_row"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


def packed(df: DataFrame, **columns: Column | str) -> DataFrame:
    """The input row as one struct ``_row`` beside the named working columns.

    Working columns can then never clash with columns of the input, whatever those are called.
    """
    picked = [F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()]
    return df.select(F.struct("*").alias(ROW), *picked)


def unpacked(df: DataFrame, columns: Sequence[str], outputs: Sequence[str] = ()) -> DataFrame:
    """The input columns again, followed by ``outputs``; an output replaces an input column of its name."""
    taken = {o.lower() for o in outputs}
    kept = [F.col(ROW)[c].alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *outputs)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer texts are Python values at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    The plan above it is cut there: later steps reread the files, also after an executor is lost.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
