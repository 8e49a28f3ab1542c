"""SentencePiece encoding and decoding with a dynamic programme over an Aho-Corasick automaton.

The automaton holds all pieces of a model. One pass over a text yields, at each position, every piece that ends
there (the automaton's output links), and each of them may improve the best segmentation up to that position:

* unigram models keep the highest sum of piece scores (Viterbi);
* BPE models have exactly one segmentation that merging gives. A piece continues it if merging its text together
  with the piece before leaves both as they are, so that test takes the place of the score.

Texts are cut where no piece spans two neighbouring characters, as before word marks (U+2581), and frequent parts are
looked up.
Characters outside the vocabulary become their UTF-8 bytes if the model has byte pieces, or else the unknown piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.rows import documents, packed, sliced, unpacked

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|^[^{MARK}]+")
#: Words and pairs of pieces that a worker remembers before it drops those not used lately, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 250_000, 40
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass(frozen=True)
class Model:
    """Pieces with score and kind in order of their ids; bpe or unigram; whether a text starts with a word mark."""

    pieces: tuple[tuple[str, float, int], ...]
    bpe: bool
    prefix: bool = True


def read_model(path: str) -> Model:
    """Read a SentencePiece model file without normalisation rules."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError(f"{path} normalises text; only models that keep it as it is are supported")
    pieces = tuple((p.piece, p.score, p.type) for p in proto.pieces)
    return Model(pieces, proto.trainer_spec.model_type == 2, rules.add_dummy_prefix)


class Memory(dict):
    """Remembers what ``find`` returns for a key.

    Each time it holds REMEMBERED keys, those not used since the last time are forgotten. So it never holds more than
    twice as many, and frequent keys stay.
    """

    def __init__(self, find: Callable):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.find(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Codec:
    """Encodes and decodes texts. What it remembers can be dropped at any time with :meth:`forget`."""

    def __init__(self, model: Model):
        self.model = model
        self.score = {p: s for p, s, kind in model.pieces if kind in (NORMAL, USER)}
        self.ids = {p: i for i, (p, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER)}
        self.bytes = {int(p[1:-1], 16): i for i, (p, _, kind) in enumerate(model.pieces) if kind == BYTE}
        self.unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
        self.floor = min(self.score.values(), default=0.0) - 10
        self.by_word = not any(MARK in p.lstrip(MARK) for p in self.score)
        self.surface = [self._surface(p, kind) for p, _, kind in model.pieces]
        self.together = {p[i : i + 2] for p in self.score for i in range(len(p) - 1)}
        self.alphabet = {c for p in self.score for c in p}
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            self.automaton.add_word(piece, (len(piece), piece))
        if self.score:
            self.automaton.make_automaton()
        #: Marked words with their ids as little-endian 32-bit bytes, and pairs of pieces that merging leaves as they are.
        self.forget()

    def forget(self) -> None:
        self.words, self.stable = Memory(self._word_ids), Memory(self._stays)

    @staticmethod
    def _surface(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(kind, piece.replace(MARK, " ").encode())

    def _stays(self, pair: tuple[str, str]) -> bool:
        """True if merging the characters of both pieces, best score first, ends with just these two (or one)."""
        left, right = pair
        parts = list(left + right)
        while len(parts) > 1:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([left, right] if left else [right])

    def segment(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are word marks; what no piece covers stands as single characters."""
        last = [""] * (len(text) + 1)
        matches = self.automaton.iter(text) if self.score else ()
        if self.model.bpe:
            stable = self.stable
            for end, (length, piece) in matches:
                end += 1
                if last[end]:
                    continue
                start = end - length
                before = last[start]
                if (before or not start) and stable[before, piece]:
                    last[end] = piece
            last = [piece or text[max(0, end - 1) : end] for end, piece in enumerate(last)]
        else:
            ends: list[list[str]] = [[c] for c in text]
            for end, (_, piece) in matches:
                ends[end].append(piece)
            best = [0.0] + [-np.inf] * len(text)
            for end, found in enumerate(ends, 1):
                for piece in found:
                    total = best[end - len(piece)] + self.score.get(piece, self.floor)
                    if total > best[end]:
                        last[end], best[end] = piece, total
        pieces, end = [], len(text)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _ids(self, text: str) -> bytes:
        """Ids of a text of characters that pieces hold, or of one other character."""
        pieces = self.segment(text)
        found = [self.ids[p] for p in pieces if p in self.ids]
        if len(found) == len(pieces):
            return pack(f"<{len(found)}i", *found)
        found = []
        for piece in pieces:
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.bytes:
                found.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
            else:
                found.append(self.unknown)
        return pack(f"<{len(found)}i", *found)

    def _word_ids(self, word: str) -> bytes:
        plain = word.lstrip(MARK).isalpha() and self.alphabet.issuperset(word)
        cuts = [] if plain else [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.together]
        if not cuts:
            return self._ids(word)
        return b"".join(self.words[word[i:j]] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        if not text:
            return np.empty(0, "<i4")
        marked = (MARK if self.model.prefix else "") + text.replace(" ", MARK)
        words = _WORD.findall(marked) if self.by_word else [marked]
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.prefix and text.startswith(" ") else text


_codecs: dict[Model, Codec] = {}


def codec(model: Model) -> Codec:
    """The codec of a model, built once per Python process."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = Codec(model)
    return _codecs[model]


def encode_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The input rows with piece_ids (array of int) and restored (decoding them gives the text again).

    Null and empty texts have no ids and are restored as the empty text. A text that itself holds word marks decodes
    to spaces there, so restored is false. Outputs replace input columns of the same name.
    """
    rows = packed(docs, text=text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in sliced(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [own.encode(t) for t in texts]
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, "<i4")])))
            same = pa.array([own.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("_row"), lists, same], ["_row", "piece_ids", "restored"])
        own.forget()  # the worker process lives on and serves other stages

    schema = rows.select("_row", F.array().cast("array<int>").alias("piece_ids"), F.lit(True).alias("restored")).schema
    return unpacked(rows.mapInArrow(encode, schema), docs.columns, ["piece_ids", "restored"])


def encoded_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every whole text of ``documents``, by a model file (piece_bpe_32k.model in TOKENIZER_DIR)."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(documents(spark, base_dir).select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "restored", "piece_ids")
