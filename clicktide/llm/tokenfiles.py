"""Token files for training: flat unsigned integers, with 64-bit document offsets beside them.

Documents are dealt out by ranges of their id and each task writes one shard:

* ``<shard>.bin`` holds the token ids of its documents one after another, little-endian, in 16 bits if the vocabulary
  allows and else in 32;
* ``<shard>.idx`` holds the document ids and then the offsets (one more than documents), as 64-bit integers.

The shards' token counts, summed up in order, give the position of each shard's first token in the whole corpus.
File names are new for every attempt, and only those of successful tasks are listed, so a retry does no harm.
Readers map the files into memory where the storage is mounted, and otherwise read the part they need.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.rows import documents
from clicktide.session import fresh_path

#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min
#: Words that a worker remembers, and the longest of them; the memory starts again when it is full.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 40


class WordEncoder(dict):
    """Encodes texts by a tokenizers file that drops white space; as a dict it maps a word to its ids as bytes.

    Such a tokenizer never joins anything across a space, so each distinct word is encoded by the library once. The
    full stop or comma after a letter is a token of its own and is cut off first. Words of the letters A to Z pass its
    normalisation in lower case and nothing else, so they go straight to its model.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.wide = self.tokenizer.get_vocab_size() > 2**16
        self.kind = "<u4" if self.wide else "<u2"
        if len(self.tokenizer.encode("a b", add_special_tokens=False).ids) != 2 or self._ids(" "):
            raise ValueError(f"{path} does not drop white space")
        if self._ids("Word") != self._letters("word") or self._ids("it's.") != self._ids("it") + self._ids("'s") + self._ids("."):
            raise ValueError(f"{path} does not split words and lower their case as expected")

    def _ids(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def _letters(self, word: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self._letters(word.lower())
        elif word[-1:] in (".", ",") and word[:-1].isascii() and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._ids(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a file, built once per Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


@dataclass(frozen=True)
class Shard:
    """A pair of files: path without ending, type of its ids, counts, and tokens in all shards before it."""

    path: str
    kind: str
    n_docs: int
    n_tokens: int
    base: int


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> list[Shard]:
    """Encode all documents and write them in ascending order of their id; return the shards in that order.

    ``end_id`` follows each document. A null or empty text is just that id; null ids come first, and rows that share
    an id stay apart. ``folder`` is a path or URI that all executors reach, with any scheme that pyarrow opens. The
    tokenizer file must exist on every executor.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer_path)
        end = np.array([end_id], own.kind).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        name = f"{part:07d}-{uuid.uuid4().hex[:8]}"
        ids, lengths = [], []
        with store.open_output_stream(f"{root}/{name}.bin") as tokens:
            for batch in batches:
                for doc_id, one in zip(batch["id"], batch["text"], strict=True):
                    encoded = own.encode(one or "") + end
                    tokens.write(encoded)
                    ids.append(NO_ID if pd.isna(doc_id) else doc_id)
                    lengths.append(len(encoded) // len(end))
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8")
        with store.open_output_stream(f"{root}/{name}.idx") as index:
            index.write(np.array(ids, "<i8").tobytes() + offsets.tobytes())
        yield pd.DataFrame({"part": [part], "name": [name], "kind": [own.kind], "n_docs": [len(ids)], "n_tokens": [offsets[-1]]})

    rows = docs.select(F.col(key).cast("decimal(20,0)").cast("long").alias("id"), F.col(text).alias("text"))
    dealt = rows.repartitionByRange("id").sortWithinPartitions("id")
    written = dealt.mapInPandas(write, "part long, name string, kind string, n_docs long, n_tokens long").collect()
    shards, base = [], 0
    for row in sorted(written, key=lambda r: r["part"]):
        shards.append(Shard(f"{folder}/{row['name']}", row["kind"], row["n_docs"], row["n_tokens"], base))
        base += row["n_tokens"]
    return shards


def _opened(path: str) -> pa.NativeFile:
    store, inside = fs.FileSystem.from_uri(path)
    return pa.memory_map(inside) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inside)


def shard_documents(shard: Shard) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Document id, position of its first token in the corpus, and its token ids, for all documents of a shard."""
    with _opened(f"{shard.path}.idx") as index:
        numbers = np.frombuffer(index.read_buffer(), "<i8")
    ids, offsets = numbers[: shard.n_docs], numbers[shard.n_docs :]
    width = np.dtype(shard.kind).itemsize
    with _opened(f"{shard.path}.bin") as tokens:
        for doc_id, start, end in zip(ids, offsets[:-1], offsets[1:], strict=True):
            own = np.frombuffer(tokens.read_buffer(int(end - start) * width), shard.kind)
            yield (None if doc_id == NO_ID else int(doc_id)), shard.base + int(start), own


def token_file_summary(spark: SparkSession, shards: list[Shard]) -> DataFrame:
    """Read the files back: doc_id, start (tokens before it), n_tokens, ids_crc32 (of its ids as 32-bit integers)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                rows = [(i, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, start, ids in shard_documents(shards[number])]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``documents`` as token files to shared storage and summarise them by document.

    Uses word_bpe_49k.json in TOKENIZER_DIR unless another file is named, and ends documents with id 1.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_summary(spark, write_token_files(documents(spark, base_dir), fresh_path(spark, "tokens"), path, end_id=1))
