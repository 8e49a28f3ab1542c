"""Exact duplicates against a dictionary of the texts, on rows made up for this test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from clicktide.llm.exactdup import exact_duplicates


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", row[1] or ""), []).append(row)
    for content, group in groups.items():
        group.sort(key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        for place, row in enumerate(group):
            yield row[0], group[0][0], len(group), place == 0, hashlib.sha256(content.encode()).hexdigest()


@pytest.mark.parametrize("crowd", [0, 700])
def test_groups_match_a_dictionary(spark, crowd):
    rng = random.Random(crowd)
    texts = [None, "", " \t", "same start of a text, then x", "same start of a text, then y", "é", "é", "a b", "ab", "x" * 200_000, "x" * 100_000 + " " + "x" * 100_000]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(1000 + i, "copied " + " " * (i % 3) + "text") for i in range(crowd)]
    rows += [(7, "twice"), (7, "twice"), (None, "no id"), (None, "no id "), (8, "no id")]
    rng.shuffle(rows)
    got = exact_duplicates(spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, size string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))


def test_an_empty_table_has_no_groups(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_shuffled_once(spark):
    """Grouping equal texts needs no exchange after the one by ranges."""
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    seen = []
    write = type(docs.write).parquet

    def noted(writer, path, *args, **kwargs):
        seen.append(writer._df._jdf.queryExecution().toString())
        return write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(docs.write), "parquet", noted)
        exact_duplicates(docs)
    plan = next(p for p in seen if "Window" in p).split("== Physical Plan ==")[1]
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
