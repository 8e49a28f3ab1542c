"""Chat formatting: one text per conversation, its tokens, and a mask of the tokens that count for the loss.

A turn is its role and its text, each followed by the tokenizer's separator token. Separators inside roles and texts
are escaped, so that a message can never end a turn, and unescaping gives the message back. A conversation is
rendered whole and encoded once with character offsets. The turns' places are sorted, and so are the tokens', so
binary search finds the tokens of each turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktide.llm.rows import sliced

SEPARATOR = "<|endoftext|>"
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
#: Conversations encoded at once. An encoding takes some hundred bytes a token until its ids and mask are taken from it.
ENCODED_AT_ONCE = 64
OUTPUT = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more into each that has some."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]], trained: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns, and where the texts of the role ``trained`` stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = escape(role) + SEPARATOR, escape(text)
        if role == trained and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, SEPARATOR]
        at += len(head) + len(body) + len(SEPARATOR)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    parts = [unescape(p) for p in formatted.split(SEPARATOR)[:-1]]
    return list(zip(parts[::2], parts[1::2], strict=True))


def token_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that overlap one of the sorted spans."""
    mask = np.zeros(len(offsets) + 1, np.int64)
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    if spans:
        first = np.searchsorted(ends, [s for s, _ in spans], "right")
        last = np.searchsorted(starts, [e for _, e in spans], "left")
        np.add.at(mask, first, 1)
        np.add.at(mask, last, -1)
    return np.cumsum(mask)[:-1] > 0


@cache
def load_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer of a file, byte_bpe_50k.json in TOKENIZER_DIR by default, loaded once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def trained_texts(token_ids: Sequence[int], loss_mask: Sequence[bool], tokenizer: Tokenizer) -> list[str]:
    """The messages under a loss mask, read from the tokens: each stretch of masked tokens is one."""
    edges = np.flatnonzero(np.diff(np.asarray(loss_mask, np.int8), prepend=0, append=0))
    return [unescape(tokenizer.decode(list(token_ids[a:b]), skip_special_tokens=False)) for a, b in edges.reshape(-1, 2)]


def encoded_turns(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, trained: str) -> Iterator[pa.RecordBatch]:
    """The columns of OUTPUT for rows of conv_id and turns, a few conversations at a time."""
    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in sliced(batches, ENCODED_AT_ONCE):
        rendered = [render([(t["role"], t["text"]) for t in one], trained) for one in batch["turns"].to_pylist()]
        encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
        masks = [token_mask(e.offsets, spans) for e, (_, spans) in zip(encoded, rendered, strict=True)]
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"],
            pa.array([text for text, _ in rendered], pa.string()),
            pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
            pa.array(masks, pa.list_(pa.bool_())),
            pa.array([[{"start": s, "end": e} for s, e in spans] for _, spans in rendered], places),
        ], ["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"])


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None, trained: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): formatted, token_ids, loss_mask, loss_spans.

    Turns go by number, equal or missing numbers (first) by role and text; repeated rows stay. Null roles and texts
    are empty. Rows with a null conv_id form one conversation. loss_spans are the character places, end exclusive,
    of the texts of the role ``trained``; a separator stands on both sides, so no token reaches beyond them. A
    conversation is one output row and has to fit into a task. The tokenizer (byte_bpe_50k.json in TOKENIZER_DIR by
    default) must have the separator as a special token.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_turns(batches, load_tokenizer(tokenizer_path), trained)

    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return whole.mapInArrow(encode, OUTPUT)
