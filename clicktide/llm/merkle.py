"""Merkle manifest of a dataset: one root digest for all rows, and a witness for each that proves it belongs to the root.

Rows are leaves. They are dealt into groups, and each group's leaves stand in the order of their key. Runs of ARITY
consecutive nodes become their digest until one node remains, the group's subroot. The subroots become the root in
the same way.

A leaf's witness grows as the tree is built. Leaves are appended one after another. When a run is complete, every leaf
below it gets the digests of its node's siblings, and the run's digest is appended one level up. Blocks of BLOCK leaves
begin at multiples of that number, so each task builds whole subtrees. Their roots are then appended as leaves of a
further tree, whose witnesses extend those of the block. So no task ever holds more than BLOCK nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.rows import ROW, packed, saved, unpacked

ARITY = 8
#: Levels of a block, and its leaves.
LEVELS = 3
BLOCK = ARITY**LEVELS
SIZE = 32


def digest(nodes: bytes) -> bytes:
    """SHA-256 of digests, which are written as hexadecimal text one after another."""
    return hashlib.sha256(nodes.hex().encode()).digest()


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields. Each is ``-`` if null and else its length in bytes, a colon and its text."""
    def told(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    named = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.unhex(F.sha2(F.concat(*map(told, named)).cast("binary"), 256))


class WitnessedTree:
    """A tree that leaves are appended to. ``siblings`` and ``path`` hold each leaf's witness so far.

    siblings: digests from the lowest level up, those of a run from left to right. path: two bytes a level, the
    node's place in its run and the number of its siblings.
    """

    def __init__(self) -> None:
        self.siblings: list[bytes] = []
        self.path: list[bytes] = []
        #: By level, the nodes that wait for siblings: digest, first leaf, end of its leaves.
        self.waiting: list[list[tuple[bytes, int, int]]] = [[]]

    def append(self, leaf: bytes) -> None:
        at = len(self.path)
        self.siblings.append(b"")
        self.path.append(b"")
        self._add(0, (leaf, at, at + 1))

    def _add(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append(node)
        if len(self.waiting[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        whole = b"".join(node for node, _, _ in run)
        for place, (_, first, end) in enumerate(run):
            others = whole[: place * SIZE] + whole[(place + 1) * SIZE :]
            step = bytes([place, len(run) - 1])
            for leaf in range(first, end):
                self.siblings[leaf] += others
                self.path[leaf] += step
        self._add(level + 1, (digest(whole), run[0][1], run[-1][2]))

    def close(self, levels: int) -> bytes:
        """Complete the open runs of so many levels and return the one node above them."""
        for level in range(levels):
            if level < len(self.waiting) and self.waiting[level]:
                self._complete(level)
        return self.waiting[levels][0][0]


def levels_of(leaves: int) -> int:
    """Levels until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def fold(leaf: bytes, path: bytes, siblings: bytes) -> bytes:
    """The root that follows from a leaf and its witness."""
    at = 0
    for place, others in zip(path[::2], path[1::2], strict=True):
        run = siblings[at * SIZE : (at + others) * SIZE]
        leaf, at = digest(run[: place * SIZE] + leaf + run[place * SIZE :]), at + others
    return leaf


def _placed(leaves: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``at``, the place in the column ``group`` from 0, and ``size``, the group's rows.

    The rows are sorted by ranges. What a range holds of a group is counted, and the counts of the ranges before it
    are added, so a large group takes many tasks.
    """
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = saved(dealt.withColumn("number", F.monotonically_increasing_id()), "leaves")
    dealt = dealt.withColumn("range", F.shiftright("number", 33))
    found = dealt.groupBy("range", "group").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy("group")
    earlier = F.sum("n").over(every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = found.select(
        F.col("range").alias("_range"), F.col("group").alias("_group"),
        (F.col("first") - F.coalesce(earlier, F.lit(0))).alias("start"), F.sum("n").over(every).alias("size"))
    same = (F.col("range") == F.col("_range")) & F.col("group").eqNullSafe(F.col("_group"))
    return dealt.join(ranges, same).select(ROW, "group", "digest", (F.col("number") - F.col("start")).alias("at"), "size")


def _append(block: pa.Table) -> pa.Table:
    """The block's rows with their witnesses within it and its root."""
    block = block.sort_by("at")
    size, tree = block.column("size")[0].as_py(), WitnessedTree()
    for leaf in block.column("digest").to_pylist():
        tree.append(leaf)
    root = tree.close(LEVELS if size > BLOCK else levels_of(size))
    added = {"path": tree.path, "siblings": tree.siblings, "root": [root] * len(block)}
    for name, values in added.items():
        block = block.append_column(name, pa.array(values, pa.binary()))
    return block.select([ROW, "group", "at", "size", *added])


def _witnessed(nodes: DataFrame) -> DataFrame:
    """Columns _row, group, at, size, path, siblings, root from placed nodes."""
    empty = F.lit(None).cast("binary")
    schema = nodes.select(ROW, "group", "at", "size", empty.alias("path"), empty.alias("siblings"), empty.alias("root")).schema
    blocks = nodes.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("group", "block")
    done = saved(blocks.applyInArrow(_append, schema), "witnesses")
    if (done.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return done
    roots = done.where(F.col("at") % BLOCK == 0).select(
        F.struct(F.col("group").alias("_group")).alias(ROW), "group", F.expr(f"at div {BLOCK}").alias("at"),
        F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest"))
    above = _witnessed(roots).select(
        F.col("group").alias("_group"), F.col("at").alias("_block"), F.col("path").alias("_path"),
        F.col("siblings").alias("_siblings"), F.col("root").alias("_root"))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.expr(f"at div {BLOCK}") == F.col("_block"))
    return done.join(above, same).select(
        ROW, "group", "at", "size", F.concat("path", "_path").alias("path"),
        F.concat("siblings", "_siblings").alias("siblings"), F.col("_root").alias("root"))


def manifest(leaves: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """The input rows with subroot, root, path and siblings, which replace columns of those names.

    ``leaf`` holds a digest for each row, as :func:`row_digest` gives it. All columns travel with it, so select few of them.
    Groups and keys go in ascending order, nulls first, and rows with equal keys by their digest. Repeated rows are
    leaves of their own. An empty table gives an empty result. :func:`fold` leads from a leaf to the root.
    """
    nodes = packed(leaves, group=group, key=key, digest=leaf)
    own = _witnessed(_placed(nodes, ["group", "key", "digest"]))
    subroots = own.where("at = 0").select(F.struct("group").alias(ROW), F.lit(0).alias("group"), F.col("root").alias("digest"))
    top = _witnessed(_placed(subroots, [f"{ROW}.group"])).select(
        F.col(ROW)["group"].alias("_group"), F.col("path").alias("_path"), F.col("siblings").alias("_siblings"), F.col("root").alias("_root"))
    both = own.join(top, F.col("group").eqNullSafe(F.col("_group"))).select(
        ROW, F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("path", "_path").alias("path"),
        F.concat("siblings", "_siblings").alias("siblings"))
    return unpacked(both, leaves.columns, ["subroot", "root", "path", "siblings"])


def folded(rows: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Manifest rows with ``folded_root``, the root that follows from the column ``leaf`` and the row's witness."""
    schema = rows.withColumn("folded_root", F.lit(None).cast("binary")).schema

    def climb(batches):
        for batch in batches:
            witness = zip(*(batch.column(c).to_pylist() for c in (leaf, "path", "siblings")), strict=True)
            yield batch.append_column("folded_root", pa.array([fold(*w) for w in witness], pa.binary()))

    return rows.mapInArrow(climb, schema)
