"""Exact duplicates by sorting contents: equal texts become neighbours, and one row of each group stays.

Texts are compared without white space. Spark samples the texts' beginnings and hashes, deals the rows out by ranges of
them and sorts each range, on disk if need be. Rows next to each other then belong together if their whole texts are
equal. All of this takes one shuffle of the texts.

A text with more than a partition's share of all rows or bytes is dealt into pieces of about that share. Only the
first row of each piece is compared again. There are at most two such texts for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.rows import documents, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Characters at a text's start that ranges are made from, before its hash.
HEAD = 16


def _crowded(rows: DataFrame) -> DataFrame:
    """Columns crowded, pieces: the hashes of texts that fill more than a partition, and the partitions they fill."""
    sizes = saved(rows.groupBy("hash").agg(F.count("*").alias("n"), F.sum(F.octet_length("content")).alias("bytes")), "sizes")
    every = sizes.agg(F.sum("n"), F.sum("bytes")).first()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most_rows, most_bytes = (max(1.0, (total or 0) / partitions) for total in every)
    filled = F.ceil(F.greatest(F.col("n") / most_rows, F.col("bytes") / most_bytes))
    return sizes.select(F.col("hash").alias("crowded"), F.least(filled, "n").cast("int").alias("pieces")).where("pieces > 1")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, keep_id (of the row that stays), group_size, kept and text_sha256 (without white space).

    Of equal texts, the one with the most characters before white space is removed stays, then the smallest id. Null
    texts count as empty, and all empty and blank texts are equal. A row without an id only stays if its group has no
    other row as long. Of repeated rows exactly one stays. Other columns are ignored, and an empty table gives an
    empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.length(whole).alias("size"),
                       F.regexp_replace(whole, WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("hash", F.xxhash64("content"))
    crowded = F.broadcast(_crowded(rows))  # two rows a partition at most
    dealt = rows.join(crowded, F.col("hash") == F.col("crowded"), "left").select(
        "doc_id", "size", "content", "hash", F.substring("content", 1, HEAD).alias("head"),
        F.coalesce("pieces", F.lit(1)).alias("pieces"), F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).alias("piece"))

    place = ["head", "hash", "piece"]
    equal = Window.partitionBy(*place, "content")
    best_first = equal.orderBy(F.desc("size"), F.asc_nulls_last("doc_id"))
    compared = dealt.repartitionByRange(*place).select(
        "doc_id", "size", "pieces", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
        F.first("doc_id").over(best_first).alias("first_id"), (F.row_number().over(best_first) == 1).alias("is_first"),
        F.count("*").over(equal).alias("n"))
    compared = saved(compared, "compared")

    best = F.min(F.struct(-F.col("size"), F.col("doc_id").isNull().alias("unknown"), "doc_id"))
    merged = compared.where("pieces > 1 and is_first").groupBy("text_sha256").agg(best.alias("best"), F.sum("n").alias("all"))
    merged = merged.select(F.col("text_sha256").alias("merged"), F.col("best.doc_id").alias("best_id"), "all")
    both = compared.join(F.broadcast(merged), F.col("text_sha256") == F.col("merged"), "left")
    alone = F.col("merged").isNull()
    return both.select(
        "doc_id", F.when(alone, F.col("first_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.when(alone, F.col("n")).otherwise(F.col("all")).alias("group_size"),
        (F.col("is_first") & (alone | F.col("doc_id").eqNullSafe(F.col("best_id")))).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ``documents`` whose texts are equal but for white space."""
    return exact_duplicates(documents(spark, base_dir))
