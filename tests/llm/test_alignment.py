"""Tokenizer alignment against a token-by-token restatement with the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from clicktide.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, encoders, library):
    whole = (" " + text).encode() if text else b""
    a = library.encode(" " + text, add_special_tokens=False).ids if text else []
    b = encoders.b.encode(text) if text else []
    if any(b"".join(surface[i] for i in ids) != whole for ids, surface in ((a, encoders.bytes_a), (b, encoders.bytes_b))):
        return []
    ends = [list(accumulate(len(surface[i]) for i in ids)) for ids, surface in ((a, encoders.bytes_a), (b, encoders.bytes_b))]
    found, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        found.append(tuple([i for i, end in zip(ids, own, strict=True) if last < end <= cut] for ids, own in ((a, ends[0]), (b, ends[1]))))
        last = cut
    return found


@pytest.mark.parametrize("block", [50, 3_000_000])
def test_alignment_matches_a_restatement(spark, paths, monkeypatch, block):
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "BLOCK_TOKENS", block)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 6)
    library, encoders, rng = Tokenizer.from_file(paths[0]), alignment.Encoders(*paths), random.Random(8)
    library.encode_special_tokens = True
    # Made-up texts with control strings, byte pieces and word marks inside.
    parts = ["the ", "tokenizer ", "a", " ", "    ", "é", "日本", "\n", "\U0001f600", "<|endoftext|>", "</s>", "<0x41>", "▁", "12", "\t", "'ll", "\x1c", " "]
    texts = [None, "", " ", "the", "the"] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, N_links string")
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths).collect()}

    groups = [groups_of(t, encoders, library) for t in texts]
    links = [[pair for group in own for pair in product(*group)] for own in groups]
    counts, highest = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for i, (own, pairs) in enumerate(zip(groups, links, strict=True)):
        told = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        assert got[i] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs), sum(counts[p] == highest[p[0]] for p in pairs),
            sum(counts[p] for p in pairs), hashlib.sha256(told.encode()).hexdigest() if own else ""), texts[i]


def test_lockstep_finds_common_ends():
    ends_a, ends_b = np.array([2, 3, 7, 9, 12]), np.array([3, 5, 7, 12])
    groups = alignment.lockstep(ends_a, np.array([0, 3, 3, 5]), ends_b, np.array([0, 3, 3, 4]))
    assert groups.tolist() == [[0, 2, 0, 1], [2, 3, 1, 3], [3, 5, 3, 4]]


def test_empty_tables_align(spark, paths):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
