"""SimHash fingerprints of texts, and search for all fingerprints within a Hamming distance.

Each word votes with a weight on every bit of its 64-bit hash. The votes of two bits share one 64-bit sum (one in its
lower half, one in its upper), so 32 sums over the exploded words of a text hold all of them.

Search uses permuted block tables. The 64 bits are cut into blocks. Two fingerprints that differ in at most r bits
agree in all but r blocks at least, so a table for each choice of the other blocks finds every such pair by an
equality join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.rows import packed, unpacked

LANES = 32
#: Bit 0 and bit 32.
PAIR = (1 << LANES) + 1
#: Most letters of a word that add to its weight: short words are the common ones.
LONGEST_WEIGHT = 12


def fingerprints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row (key, fingerprint) for each distinct value of the column ``key``, by the words of its texts.

    Words stand between white space and weigh as the square of their length, up to LONGEST_WEIGHT letters. Equal
    texts have equal fingerprints. A null, empty or blank text has the fingerprint 0. Rows that share a key count as one text. Up to
    two thousand million weighted votes fit in a bit's sum.
    """
    words = docs.select(F.col(key), F.explode(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+")).alias("word"))
    size = F.least(F.length("word"), F.lit(LONGEST_WEIGHT)).cast("long")
    hashed = words.select(key, F.xxhash64("word").alias("h"), (size * size).alias("weight"))
    votes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"v{i}") for i in range(LANES)]
    summed = hashed.groupBy(key).agg(F.sum("weight").alias("all"), *votes)
    low = [F.when(F.col(f"v{i}").bitwiseAND(F.lit(2**LANES - 1)) * 2 > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(LANES)]
    high = [F.when(F.shiftrightunsigned(f"v{i}", LANES) * 2 > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(LANES)]
    halves = summed.select(key, sum(low, F.lit(0)).cast("long").alias("low"), sum(high, F.lit(0)).cast("long").alias("high"))
    return halves.select(key, F.shiftleft("high", LANES).bitwiseOR(F.col("low")).alias("fingerprint"))


def distance(one: Column, other: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of two texts' weighted words: 1 for equal fingerprints, 0 from half of the bits on."""
    return F.greatest(F.cos(distance(one, other) * (3.141592653589793 / 64)), F.lit(0.0))


def as_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _masks(radius: int, blocks: int) -> list[int]:
    """For each choice of blocks that must agree, a mask of their bits, as a signed 64-bit number."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def within_distance(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Distinct pairs (query, found) of 64-bit fingerprints that differ in at most ``radius`` bits.

    Both inputs have a column fingerprint; repeated and null ones are dropped first, so copies cost nothing. More
    blocks make longer keys (for 3 bits, 6 blocks give 20 tables on about 32 bits), so fewer rows meet in vain.
    """
    masks = F.array(*map(F.lit, _masks(radius, blocks)))

    def tables(rows: DataFrame, name: str) -> DataFrame:
        own = rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return own.select(name, F.posexplode(masks).alias("t", "mask")).select(
            name, F.col("t"), F.col(name).bitwiseAND(F.col("mask")).alias("agreed"))

    def agrees(mask: Column) -> Column:
        return F.col("query").bitwiseXOR(F.col("found")).bitwiseAND(mask) == 0

    left, right = tables(queries, "query").alias("l"), tables(stored, "found").alias("r")
    same_key = (F.col("l.t") == F.col("r.t")) & (F.col("l.agreed") == F.col("r.agreed"))
    first_table = F.array_position(F.transform(masks, agrees), True) == F.col("l.t") + 1
    return left.join(right, same_key & (distance(F.col("query"), F.col("found")) <= radius) & first_table).select("query", "found")


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows with ``fingerprint``, which replaces a column of that name; rows without an id have none."""
    found = fingerprints(docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).where("_id is not null"), "_id", "_text")
    return unpacked(packed(docs, own=key).join(found, F.col("own") == F.col("_id"), "left"), docs.columns, ["fingerprint"])
