"""Near-duplicate documents: MinHash signatures in an LSH forest, links confirmed on the full shingle sets.

Documents with the same set of word shingles are folded into one class first. The forest holds each class
once per tree, under a key of several MinHash values, and each tree is sorted by that key. Classes whose keys
share a long enough prefix stand next to each other there and are candidates. Three passes keep the number of
comparisons near the number of classes, however large a group of near copies is:

1. In a few trees, each class is compared with the first class of its region (the run of keys with a common
   prefix). Confirmed links give provisional components.
2. Over all trees, only regions that still hold several components are looked at, and only pairs across
   components. Pairs whose whole signatures agree too little are left; the others are compared on their full sets
   where they stand, and one link from a class to another component is enough. A crowded region is dealt into parts,
   which are compared each for itself, in other parts in each tree.
3. Classes of crowded regions go deeper: they get longer keys, in so many more trees that a pair at the threshold is
   missed as rarely as in the others. What still shares a region there is compared completely.

No task holds more of a region at once than PART_SHINGLES and the rows of one batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clicktide.llm.components import connected_components
from clicktide.llm.rows import documents, saved
from clicktide.llm.shingles import shingle_set

TREES = 20
DEPTH = 8
MIN_DEPTH = 3
FIRST_TREES = 4
#: Trees for classes of crowded regions, whose keys must agree in all DEPTH values. At a similarity of 0.8, a pair shares
#: no region with the same chance as in TREES trees at MIN_DEPTH: (1 - 0.8**8)**79 = (1 - 0.8**3)**20.
DEEP_TREES = 79
#: Shingles of a region that are compared in one part.
PART_SHINGLES = 1_000_000
#: Standard errors that a signature may fall short of the wanted similarity.
SLACK = 6
SHINGLE_BLOCK = 4096
#: Sets compared with another at once.
COMPARED = 64
#: Most ids that are sent to every executor to pick their texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000



@cache
def _hashes(trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of the hash functions behind so many trees."""
    rng = np.random.default_rng(trees)
    return rng.integers(0, 2**63, trees * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, trees * DEPTH, dtype=np.uint64)


def signature(shingles: np.ndarray, trees: int = TREES) -> np.ndarray:
    """One 16-bit MinHash value per position of the forest's keys."""
    factors, shifts = _hashes(trees)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), SHINGLE_BLOCK):
        block = shingles[start : start + SHINGLE_BLOCK, None] * factors + shifts
        np.minimum(least, block.min(axis=0), out=least)
    return least.astype(">u2")


def _signatures(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text or "", width) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_hash": [xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets],
                "signature": [signature(s).tobytes() if len(s) else None for s in sets],
            })

    return sign


def _sorted_trees(classes: DataFrame, trees: int) -> DataFrame:
    """A row per class and tree, sorted by tree and key, in even slices."""
    key = F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})")
    rows = classes.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    keyed = rows.select("tree", key.alias("key"), "doc_id").withColumn("prefix", F.expr(f"substring(key, 1, {2 * MIN_DEPTH})"))
    return keyed.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")


def _runs(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, with a number ``run`` for each stretch of equal ``by``; no stretch is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and (held[-1][by].iloc[-1] == batch[by].iloc[-1]).all():
            held.append(batch)
            continue
        rows = pd.concat([*held, batch], ignore_index=True)
        new = np.logical_or.reduce([(rows[c] != rows[c].shift()).to_numpy() for c in by])
        cuts = np.flatnonzero(new)
        yield rows.iloc[: cuts[-1]].assign(run=np.cumsum(new)[: cuts[-1]])
        held = [rows.iloc[cuts[-1] :].reset_index(drop=True)]
    if held:
        yield pd.concat(held, ignore_index=True).assign(run=0)


def _with_leader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _runs(batches, ["tree", "prefix"]):
        leader = rows.groupby("run")["doc_id"].transform("min")
        pairs = pd.DataFrame({"a": leader, "b": rows["doc_id"]})
        yield pairs[pairs["a"] != pairs["b"]].drop_duplicates()


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the shingle sets reach the similarity with ``one``."""
    every = np.concatenate(others)
    sizes = np.array([len(o) for o in others])
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    common = np.add.reduceat((one[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(one) + sizes - common)


def _links_across(rows: pd.DataFrame, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between components among some rows: for each row, one to every other component that it reaches.

    Rows of smaller components are compared with those of larger ones, the likeliest first.
    """
    _, part, sizes = np.unique(rows["component"], return_inverse=True, return_counts=True)
    if len(sizes) < 2:
        return
    percent, ids = round(100 * similarity), rows["doc_id"].to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"]), ">u2").reshape(len(rows), -1).astype(np.uint16)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    least = similarity - SLACK * (similarity * (1 - similarity) / signatures.shape[1]) ** 0.5
    place = np.argsort(np.argsort(sizes, kind="stable"))[part]
    for i in np.flatnonzero(place < len(sizes) - 1):
        others = np.flatnonzero(place > place[i])
        agree = (signatures[others] == signatures[i]).mean(axis=1)
        likely = np.argsort(-agree, kind="stable")[: (agree >= least).sum()]
        others = others[likely]
        while len(others):
            now, others = others[:COMPARED], others[COMPARED:]
            linked = now[_similar(sets[i], [sets[o] for o in now], percent)]
            reached, first = np.unique(place[linked], return_index=True)
            yield from ((ids[i], ids[o]) for o in linked[first])
            others = others[~np.isin(place[others], reached)]


def _between_components(similarity: float):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _runs(batches, ["region", "part"]):
            found = [link for _, part in rows.groupby("run", sort=False) for link in _links_across(part, similarity)]
            yield pd.DataFrame(found, columns=["a", "b"])

    return links


def _shingles(width: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    return cut


def _picked(texts: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """The texts of some ids. most: an upper bound of their number, which decides whether they are broadcast."""
    return texts.join(F.broadcast(ids) if most <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    percent = round(100 * similarity)
    pairs = saved(pairs.distinct(), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    picked = _picked(texts, ids, 2 * pairs.count())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, None
        for batch in batches:
            kept = []
            for a, b, text_a, text_b in batch[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                if text_a != last:
                    last, left = text_a, shingle_set(text_a, width)
                right = shingle_set(text_b, width)
                if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
                    continue
                both = np.concatenate([left, right])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(left) + len(right) - common):
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"])

    second = pairs.join(picked, F.col("b") == F.col("doc_id")).select("a", "b", F.col("text").alias("text_b"))
    both = second.join(picked, F.col("a") == F.col("doc_id")).select("a", "b", F.col("text").alias("text_a"), "text_b")
    return both.mapInPandas(compare, "a long, b long")


def _open_regions(labelled: DataFrame, trees: int, depth: int) -> DataFrame:
    """Columns region, doc_id, component, size and total for the regions that hold several components.

    labelled: doc_id, component, size (its shingles) and signature. total: the shingles of all rows of the region.
    """
    prefix = F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * depth})")
    rows = labelled.select("doc_id", "component", "size", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    spread = rows.select(F.xxhash64("tree", prefix).alias("region"), "doc_id", "component", "size")
    several = spread.groupBy("region").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("size").alias("total")).where("low < high")
    return spread.join(several.select("region", "total"), "region")


def _part(total: Column) -> Column:
    """The part of a document when so many shingles are dealt into parts."""
    return F.pmod(F.xxhash64("doc_id", "region"), F.ceil(total / PART_SHINGLES))


def _whole_regions(regions: DataFrame) -> DataFrame:
    """The rows of regions, copied so that any two of different components meet in a part.

    Each part is a pair: a part of all rows, and a part of the guests, the rows outside the largest component.
    """
    sizes = regions.groupBy("region", "component").agg(F.sum("size").alias("own")).groupBy("region").agg(
        F.max_by("component", F.struct("own", "component")).alias("largest"), (F.sum("own") - F.max("own")).alias("guests"))
    rows = regions.join(saved(sizes, "regions"), "region")
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.ceil(n / PART_SHINGLES) - 1)
    here = F.transform(every(F.col("guests")), lambda g: F.struct(_part(F.col("total")).alias("all"), g.alias("guests")))
    there = F.transform(every(F.col("total")), lambda a: F.struct(a.alias("all"), _part(F.col("guests")).alias("guests")))
    parts = F.when(F.col("component") == F.col("largest"), here).otherwise(F.array_union(here, there))
    return rows.select("region", "doc_id", "component", F.explode(parts).alias("part"))


def _deeper(crowded: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The rows of crowded regions (doc_id, component, size) with a signature for DEEP_TREES."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = [signature(shingle_set(text, width), DEEP_TREES).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "signature": signed})

    picked = _picked(texts, crowded.select("doc_id"), crowded.count())
    return crowded.join(picked.mapInPandas(sign, "doc_id long, signature binary"), "doc_id")


def _linked(parts: DataFrame, classes: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links (a, b) across components within each part of a region."""
    sets = _picked(texts, parts.select("doc_id").distinct(), parts.count()).mapInPandas(_shingles(width), "doc_id long, shingles binary")
    full = parts.join(classes.select("doc_id", "signature").join(sets, "doc_id"), "doc_id")
    return full.repartition("region", "part").sortWithinPartitions("region", "part").mapInPandas(
        _between_components(similarity), "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per input row: doc_id, n_shingles, component_id (smallest linked id) and kept (the row's id is that one).

    Two texts are linked when the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``similarity``; components follow links through. Links are searched at random but fixed hash orders: a pair
    right at the threshold is missed with a chance of about one in a million, and every reported
    link is confirmed on the full sets.

    Null, empty and blank texts have no shingles, are linked with nothing and kept. Texts of fewer than ``width``
    words are one shingle. Rows that repeat an id count as one document with several texts, and all share its
    component. Rows with a null id are never linked: component_id is null and they are kept. Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = saved(rows.mapInPandas(
        _signatures(width), "doc_id long, n_shingles long, set_hash long, signature binary"), "signatures")
    linkable = signed.where("signature is not null and doc_id is not null")
    first = F.min(F.struct("doc_id", F.col("n_shingles").alias("size"), "signature")).alias("first")
    classes = saved(linkable.groupBy("set_hash").agg(first).select("set_hash", "first.*"), "classes")
    member = linkable.select("doc_id", "set_hash").join(
        classes.select("set_hash", F.col("doc_id").alias("first_id")), "set_hash").select("doc_id", "first_id")
    same_id = member.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.collect_set("first_id").alias("ids")).where(
        "size(ids) > 1").select("a", F.explode("ids").alias("b"))

    texts = rows.where("doc_id is not null and text is not null")
    first = _sorted_trees(classes, FIRST_TREES).mapInPandas(_with_leader, "a long, b long")
    links = saved(_confirmed(first, texts, width, similarity).union(same_id), "links")
    found = connected_components(links)

    labelled = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "size", "signature", F.coalesce("component", "doc_id").alias("component"))
    regions = saved(_open_regions(saved(labelled, "labelled"), TREES, MIN_DEPTH), "regions")
    links = saved(links.union(_linked(regions.withColumn("part", _part(F.col("total"))), classes, texts, width, similarity)), "links")
    final = connected_components(links)
    crowded = saved(regions.where(F.col("total") > PART_SHINGLES).select("doc_id", "size").distinct(), "crowded")
    if not crowded.isEmpty():
        now = crowded.join(final, F.col("doc_id") == F.col("node"), "left").select("doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
        deeper = saved(_open_regions(saved(_deeper(now, texts, width), "deeper"), DEEP_TREES, DEPTH), "regions")
        parts = saved(_whole_regions(deeper), "regions")
        final = connected_components(links.union(_linked(parts, classes, texts, width, similarity)))

    by_set = classes.join(final, F.col("doc_id") == F.col("node"), "left").select(
        F.col("set_hash").alias("_set"), F.coalesce("component", "doc_id").alias("_component"))
    by_row = signed.join(by_set, F.col("set_hash") == F.col("_set"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"))
    return by_row.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: pairs of words as shingles, a similarity of at least 0.8."""
    return near_duplicates(documents(spark, base_dir), width=2, similarity=0.8)
