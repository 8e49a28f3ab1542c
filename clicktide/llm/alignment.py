"""Alignment of two tokenizers over the same texts: where their tokens end together, and which ids stand for each other.

Each token covers some bytes of a text. Both sequences are walked at once: the token that ends first moves on, and where
both end at the same byte, the tokens since the last such place form a group. All texts of a block take their steps
together, as numpy vectors of pointers; texts that are done leave the vectors. Tokens of a group are linked.

A link's count is the number of documents that hold it. Each block lists its links once, with the number of its
documents that hold them. These lists are joined with their sums over all blocks, and only then meet the documents again.
So the rows shuffled are the different links of each block, not those of each document.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clicktide.llm.pieces import BYTE, MARK, read_model
from clicktide.llm.rows import ROW, documents, packed, saved, unpacked

#: Texts are encoded so many at a time, and a block ends after so many tokens of both kinds.
ENCODED, BLOCK_TOKENS = 128, 3_000_000
#: Tokens of a long text between the places where a further pair of pointers may start.
LANE = 512
#: Larger groups are linked by their different ids instead of token by token.
LARGE_GROUP = 4096
#: How byte-level tokenizers split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoders:
    """A byte-level tokenizers file (A) and a SentencePiece model (B), with the bytes of each of their tokens.

    Where a token's id is also its rank among the merges, tiktoken gives the same ids as the tokenizers library, in a
    quarter of the time. Other files are refused.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        surfaces = {BYTE: lambda piece: bytes([int(piece[1:-1], 16)])}

        with open(path_a, encoding="utf-8") as file:
            told = json.load(file)
        letters, vocabulary = _byte_letters(), told["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in told["model"]["merges"]]
        if merged != list(range(256, 256 + len(merged))) or told["pre_tokenizer"]["type"] != "ByteLevel" or told["normalizer"]:
            raise ValueError(f"{path_a} is not a plain byte-level tokenizer with ids in the order of its merges")
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merged)}
        self.a, self.b = Encoding(path_a, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_file=path_b)
        self.bytes_a = sorted(ranks, key=ranks.get)
        self.bytes_b = [surfaces.get(kind, lambda piece: piece.replace(MARK, " ").encode())(piece) for piece, _, kind in read_model(path_b).pieces]
        self.sizes = [np.array([len(t) for t in own], np.int64) for own in (self.bytes_a, self.bytes_b)]
        #: What is written for an id, by what follows it: another token of its side, or the end of that side.
        self.written = [f"{i}{end}" for own, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for end in (",", last) for i in range(len(own))]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both kinds for each text after a space; none if it is empty or either loses something of it.

        Neither file normalises texts. So bytes only get lost where a text holds a word mark, which is longer than the
        space it becomes.
        """
        for start in range(0, len(texts), ENCODED):
            some = [t or "" for t in texts[start : start + ENCODED]]
            for text, b in zip(some, self.b.encode(some, num_threads=1), strict=True):
                a, b, size = np.array(self.a.encode_ordinary(" " + text), np.int32), np.array(b, np.int32), len(text.encode()) + 1
                whole = text and self.sizes[0][a].sum() == size == self.sizes[1][b].sum()
                yield (a, b) if whole else (a[:0], b[:0])


def lockstep(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray) -> np.ndarray:
    """Groups of all texts as rows (start and end in A, start and end in B), in order.

    ends: the byte at which each token ends, text after text. first: each text's first token, and the number of all.
    A long text is walked in several parts at once, from places about LANE tokens apart where tokens of both end.
    """
    far = np.arange(LANE, len(ends_a), LANE)
    there = np.searchsorted(ends_b, ends_a[far - 1])
    both = ends_b[there] == ends_a[far - 1]
    start_a, start_b = np.unique(np.concatenate([first_a, far[both]])), np.unique(np.concatenate([first_b, there[both] + 1]))
    a, b, stop = start_a[:-1], start_b[:-1], start_a[1:]
    cuts_a, cuts_b = [first_a[:1]], [first_b[:1]]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        a, b, cut = a + (end_a <= end_b), b + (end_b <= end_a), end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    cuts_a, cuts_b = (np.sort(np.concatenate(cuts)) for cuts in (cuts_a, cuts_b))
    return np.column_stack([cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:]])


def linked(groups: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, id in A, id in B and number of links, for all pairs of tokens that share a group; pairs can repeat."""
    size_a, size_b = groups[:, 1] - groups[:, 0], groups[:, 3] - groups[:, 2]
    pairs = size_a * size_b
    small = np.flatnonzero(pairs <= LARGE_GROUP)
    of = np.repeat(small, pairs[small])
    place = np.arange(len(of)) - np.repeat(np.cumsum(pairs[small]) - pairs[small], pairs[small])
    across = size_b[of]
    parts = [(of, ids_a[groups[of, 0] + place // across], ids_b[groups[of, 2] + place % across], np.ones(len(of), np.int64))]
    for g in np.flatnonzero(pairs > LARGE_GROUP):
        a, times_a = np.unique(ids_a[groups[g, 0] : groups[g, 1]], return_counts=True)
        b, times_b = np.unique(ids_b[groups[g, 2] : groups[g, 3]], return_counts=True)
        parts.append((np.full(len(a) * len(b), g), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _told(groups: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, encoders: Encoders) -> np.ndarray:
    """Places in ``encoders.written`` of all tokens, those of A before those of B in each group."""
    n_a, n_b = len(encoders.bytes_a), len(encoders.bytes_b)
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[groups[:, 1] - 1], last_b[groups[:, 3] - 1] = 1, 1
    codes[np.arange(len(ids_a)) + np.repeat(groups[:, 2], groups[:, 1] - groups[:, 0])] = ids_a + n_a * last_a
    codes[np.arange(len(ids_b)) + np.repeat(groups[:, 1], groups[:, 3] - groups[:, 2])] = 2 * n_a + ids_b + n_b * last_b
    return codes


#: What is known of a text before links are counted, with its links as places in its block's dictionary; and that dictionary.
FOUND = {"block": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "held": "binary", "n_held": "long"}
DICTIONARY = {"block": "long", "place": "int", "link": "long", "docs": "int"}
OUTPUTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _block(ids: list[tuple[np.ndarray, np.ndarray]], encoders: Encoders) -> tuple[dict, dict]:
    """FOUND of all texts of a block, and its DICTIONARY, without the block's number."""
    first_a, first_b = (np.cumsum([0, *(len(own[side]) for own in ids)]) for side in (0, 1))
    ids_a, ids_b = (np.concatenate([own[side] for own in ids]) for side in (0, 1))
    groups = lockstep(np.cumsum(encoders.sizes[0][ids_a]), first_a, np.cumsum(encoders.sizes[1][ids_b]), first_b)
    first_group = np.searchsorted(groups[:, 0], first_a)

    of, a, b, times = linked(groups, ids_a, ids_b)
    links, place = np.unique(a * np.int64(len(encoders.bytes_b)) + b, return_inverse=True)
    own, back = np.unique((np.searchsorted(first_group, of, "right") - 1) * np.int64(len(links) + 1) + place, return_inverse=True)
    times = np.bincount(back, times, len(own)).astype(np.int64)
    text, place = own // (len(links) + 1), (own % (len(links) + 1)).astype(np.int32)
    first_link = np.searchsorted(text, np.arange(len(ids) + 1))

    told, digests, held = _told(groups, ids_a, ids_b, encoders), [], []
    for start, end, first, last in zip(first_a + first_b, (first_a + first_b)[1:], first_link, first_link[1:]):
        groups_text = "".join(map(encoders.written.__getitem__, told[start:end].tolist()))[:-1]
        digests.append(hashlib.sha256(groups_text.encode()).hexdigest() if groups_text else "")
        steps = np.diff(place[first:last], prepend=np.int32(0))
        held.append(pa.compress(np.concatenate([steps, times[first:last].astype(np.int32)]).tobytes(), "zstd", asbytes=True))
    found = {
        "n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(first_group),
        "n_links": np.diff(np.concatenate([[0], np.cumsum(times)])[first_link]), "groups_sha256": digests, "held": held, "n_held": np.diff(first_link)}
    return found, {"place": np.arange(len(links)), "link": links, "docs": np.bincount(place, minlength=len(links))}


def _beside(rows: DataFrame, kinds: dict[str, str]) -> StructType:
    """_row and further columns; all can be null."""
    return StructType([StructField(ROW, rows.schema[ROW].dataType), *StructType.fromDDL(", ".join(f"{n} {k}" for n, k in kinds.items()))])


def _aligned(rows: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Two kinds of rows: _row with FOUND for each text, and DICTIONARY (_row is null) for each different link of a block."""
    kinds = FOUND | DICTIONARY
    schema = _beside(rows, kinds)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, number = Encoders(path_a, path_b), TaskContext.get().partitionId() << 32
        types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}

        def table(own: pa.Array, columns: dict) -> pa.RecordBatch:
            columns = columns | {"block": np.full(len(own), number)}
            arrays = [pa.array(columns[n], types[k]) if n in columns else pa.nulls(len(own), types[k]) for n, k in kinds.items()]
            return pa.RecordBatch.from_arrays([own, *arrays], [ROW, *kinds])

        for batch in batches:
            start, tokens, ids, own = 0, 0, [], batch.column(ROW)
            for end, pair in enumerate(encoders.encode(batch.column("text").to_pylist()), 1):
                ids.append(pair)
                tokens += len(pair[0]) + len(pair[1])
                if tokens >= BLOCK_TOKENS or end == len(batch):
                    found, dictionary = _block(ids, encoders)
                    yield table(own.slice(start, end - start), found)
                    yield table(pa.nulls(len(dictionary["link"]), own.type), dictionary)
                    start, tokens, ids, number = end, 0, [], number + 1

    return rows.mapInArrow(align, schema)


def _judge(texts: pa.Table, links: pa.Table) -> pa.Table:
    """The texts of a block with n_best and count_sum, from the counts of its links."""
    links = links.sort_by("place")
    counts, best = (links.column(c).to_numpy().astype(np.int64) for c in ("count", "best"))
    sums = []
    for held, size in zip(texts.column("held").to_pylist(), texts.column("n_held").to_pylist(), strict=True):
        steps, times = np.frombuffer(pa.decompress(held, 8 * size, "zstd"), np.int32).reshape(2, -1).astype(np.int64)
        place = np.cumsum(steps)
        sums.append((int(times @ best[place]), int(times @ counts[place])))
    for i, name in enumerate(("n_best", "count_sum")):
        texts = texts.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
    return texts.select([ROW, *OUTPUTS])


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """The input rows without their text, with the alignment of a byte-level tokenizers file and a SentencePiece model.

    n_a, n_b: tokens. n_groups: stretches of the text between places where tokens of both end. n_links: pairs of
    tokens that share a group. A pair of ids counts as often as there are rows with such a link; count_sum adds up the
    counts of all links, and n_best is the number of links whose count is the highest of their id in A.
    groups_sha256: digest of the ids as ``a1,a2|b1;a3|b2,b3``. These columns replace input columns of their names.

    Texts are encoded after a space. Null and empty texts, and those that one of the tokenizers does not give back
    whole, have no tokens, zeros, and an empty digest. Special tokens inside texts are plain text. Both files must
    exist on every executor.
    """
    kept = [c for c in docs.columns if c.lower() != text.lower()]
    rows = packed(docs, text=text).withColumn(ROW, F.struct(F.lit(0).alias("_"), *[F.col(ROW)[c].alias(c) for c in kept]))
    found = saved(_aligned(rows, path_a, path_b), "alignments")
    links = found.where(f"{ROW} is null").select(*DICTIONARY)
    counts = links.groupBy("link").agg(F.sum("docs").alias("count"))
    vocabulary = Encoders(path_a, path_b).b.get_piece_size()
    counts = saved(counts.withColumn("a", F.expr(f"link div {vocabulary}")), "links")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = links.join(judged, "link").select(F.col("block").alias("of_block"), "place", "count", "best")

    texts = found.where(f"{ROW} is not null").select(ROW, *FOUND)
    schema = _beside(texts, {name: FOUND.get(name, "long") for name in OUTPUTS})
    return unpacked(texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_judge, schema), kept, OUTPUTS)


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of byte_bpe_50k.json and piece_bpe_32k.model (in TOKENIZER_DIR by default) over ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = documents(spark, base_dir).select("doc_id", "text")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
