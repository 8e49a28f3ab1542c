"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of all characters over its own. A document is repeated a
Poisson-distributed number of times with that mean. The number comes from inverting the distribution at a hash of
the document, so reruns and retried tasks draw the same. All copies are then shuffled into one random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.rows import documents, packed, saved, unpacked

#: Largest mean that is drawn at once. A higher rate is the sum of several independent draws of equal mean.
DRAW_MEAN = 16.0
#: Counts that the inverted distribution goes up to; at DRAW_MEAN, more have a chance below 1e-15.
MOST_PER_DRAW = 64


def tempered_weights(docs: DataFrame, temperature: float = 0.5, source: str = "source", text: str = "text") -> DataFrame:
    """Target weights (source, weight): each source's characters to the power ``temperature``; below 1 flattens."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("size"))
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(temperature)).alias("weight"))


def repetition_rates(
    docs: DataFrame, weights: DataFrame, size_factor: float = 1.0, source: str = "source", text: str = "text"
) -> DataFrame:
    """source, rate: the mean number of copies that makes the mix match ``weights`` at ``size_factor`` times the size.

    Weights are relative and need not add up to 1. A source without weight, or with a negative one, has rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("size"))
    both = sizes.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left")
    wanted = both.withColumn("weight", F.when(F.col("size") > 0, F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))).otherwise(0.0))
    totals = wanted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = size_factor * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return wanted.join(F.broadcast(totals)).select("source", F.coalesce(F.when(F.col("weight") > 0, rate), F.lit(0.0)).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0 to MOST_PER_DRAW."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_DRAW)), start, step)["sums"]


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame, weights: DataFrame, size_factor: float = 1.0, seed: int = 1,
    key: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """The documents, repeated to meet ``weights`` (source, weight) and in random order, with the column copy (from 0).

    ``size_factor`` is the wanted size of the mix relative to the input, in characters. Rows with equal id and text
    are repeated equally often. A null source is a source of its own; null and empty texts are repeated like others of
    their source, but a source without any character has rate 0. An input column named copy is replaced. The order is
    that of a hash over partitions and within each, so writing the result keeps it.
    """
    rates = saved(repetition_rates(docs, weights, size_factor, source, text).select(
        F.col("source").alias("rate_source"), F.ceil(F.col("rate") / DRAW_MEAN).cast("int").alias("draws"),
        _cumulative(F.col("rate") / F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1))).alias("sums"),
    ), "rates")
    rows = packed(docs, id=key, text=text, source=source)
    found = rows.join(rates.where("draws > 0"), F.col("source").eqNullSafe(F.col("rate_source")))

    def count(draw: Column) -> Column:
        at = _uniform(F.lit(seed), F.col("id"), F.col("text"), draw)
        return F.size(F.filter("sums", lambda p: p <= at))

    one = count(F.lit(1))
    several = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, draw: total + count(draw))
    copies = found.withColumn("copies", F.when(F.col("draws") == 1, one).otherwise(several)).where("copies > 0")
    spread = copies.select("_row", "id", "text", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "id", "text", "copy")
    mixed = spread.select("_row", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return unpacked(mixed, docs.columns, ["copy"])


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` mixed so that each source weighs as the square root of its size, at the size of the input."""
    docs = documents(spark, base_dir)
    return mix_sources(docs, tempered_weights(docs))
