"""Merkle manifests against a plain tree over the same leaves, on rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clicktide.llm import merkle

ROWS = "doc_id long, lang string, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def leaf(doc_id, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))


def hexed(column):
    return F.lower(F.hex(column)).alias(column)


@pytest.fixture(scope="module")
def rows():
    """One language with more than a block of leaves and one leaf beyond full runs, and odd rows."""
    many = [(i, "a", f"text {i}") for i in range(merkle.BLOCK + 1)]
    return [*many, (5, None, "é"), (3, "b", None), (3, "b", None), (None, "b", ""), (9, "c", "x")]


def test_roots_match_a_plain_tree_and_every_witness_leads_there(spark, rows):
    docs = spark.createDataFrame(rows, ROWS)
    leaves = docs.select("doc_id", "lang", merkle.row_digest("doc_id", "text").alias("leaf"), F.lit("old").alias("Root"))
    built = merkle.manifest(leaves)
    assert [c.lower() for c in built.columns].count("root") == 1
    got = merkle.folded(built).select("doc_id", "lang", *map(hexed, ["leaf", "subroot", "root", "folded_root"])).collect()
    groups = {}
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[1] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(lang, []).append(leaf(doc_id, text))
    subroots = {lang: plain_tree(leaves) for lang, leaves in groups.items()}
    root = plain_tree([subroots[lang] for lang in (None, "a", "b", "c")])
    assert sorted((r.lang or "", r.leaf) for r in got) == sorted((lang or "", one) for lang, leaves in groups.items() for one in leaves)
    assert all((r.subroot, r.root, r.folded_root) == (subroots[r.lang], root, root) for r in got)


def test_an_altered_leaf_leads_elsewhere(spark, rows):
    docs = spark.createDataFrame(rows[:100], ROWS)
    other = F.when(F.col("doc_id") % 10 == 0, F.upper("text")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", merkle.row_digest("doc_id", "text").alias("leaf"), merkle.row_digest("doc_id", other).alias("now"))
    got = merkle.folded(merkle.manifest(leaves), "now").where("folded_root <> root").select("doc_id").collect()
    assert sorted(r.doc_id for r in got) == list(range(0, 100, 10))


def test_an_empty_table_has_no_manifest(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf binary")
    assert merkle.folded(merkle.manifest(leaves)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 512])
def test_witnesses_of_any_number_of_leaves(leaves):
    nodes, tree = [hashlib.sha256(bytes([n % 256, n // 256])).digest() for n in range(leaves)], merkle.WitnessedTree()
    for node in nodes:
        tree.append(node)
    root = tree.close(merkle.levels_of(leaves))
    assert root.hex() == plain_tree([n.hex() for n in nodes])
    assert {merkle.fold(*witness) for witness in zip(nodes, tree.path, tree.siblings, strict=True)} == {root}
