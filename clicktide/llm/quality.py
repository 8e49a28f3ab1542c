"""Quality rules: fixed limits on counts in a text, then gradient-boosted trees over statistics made from them.

The trees are small and complete, so each is three numpy arrays in heap order and a batch of rows walks down all
levels at once. For chosen statistics the predicted quality may only fall as they rise, whatever the labels say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clicktide.llm.rows import ROW, documents, packed, sliced, unpacked
from clicktide.llm.shingles import MULTIPLIER
from clicktide.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
GAPS = " \t\n\r\x0b\x0c"
LEAST_WORDS, MOST_REPEATED = 50, 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA = ("n_lines", "n_distinct", "n_digits", "n_capitals", "n_ends")
#: Statistics made from the counts, each with -1 if quality may only fall as it rises, else 0.
STATISTICS = {
    "log_words": 0, "word_length": 0, "symbols_a_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "digits": 0, "capitals": 0, "words_a_line": 0, "ends_a_word": 0,
}
#: Most labelled documents that the trees are fitted to, picked by a hash of their id.
SAMPLE_ROWS = 20_000


def text_counts(text: str) -> tuple[int, ...]:
    """COUNTS and EXTRA of a text. Words stand between ASCII white space; repeats are found in windows of 3 words."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(GAPS)]
    repeated = 0
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > 3:
        windows = (hashes[:-2] * MULTIPLIER + hashes[1:-1]) * MULTIPLIER + hashes[2:]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = times[which] > 1
        inside = np.zeros(len(words), bool)
        for offset in range(3):
            inside[offset : offset + len(again)] |= again
        repeated = int(inside.sum())
    return (
        len(words), len(text) - sum(map(text.count, GAPS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        len(lines), len(np.unique(hashes)), sum(map(text.count, "0123456789")), sum(w[:1].isupper() for w in words),
        sum(map(text.count, ".!?")),
    )


def _statistics(counts: np.ndarray) -> np.ndarray:
    """STATISTICS by row, from rows of COUNTS and EXTRA."""
    words, chars, symbols, dup_lines, repeats, lines, distinct, digits, capitals, ends = np.asarray(counts, float).T
    n, rows, size = np.maximum(words, 1), np.maximum(lines, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(words), chars / n, symbols / n, dup_lines / rows, repeats / n, distinct / n,
                            digits / size, capitals / n, words / rows, ends / n])


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth: feature and threshold by inner node, value by leaf; a tree a row."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality by row."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, good: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 32, ridge: float = 1.0, least: float = 1.0) -> Trees:
    """Boosted trees for a 0/1 target by second-order logistic loss, on binned features.

    signs: -1 or 1 where the prediction may only fall or rise with a feature, else 0. A split on such a feature must
    order its sides so, and the value between them bounds all that lies below either side.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)])
    share = np.clip(good.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total, inner = np.full(len(rows), start), 2**depth - 1
    features, thresholds, values = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - good, np.maximum(p * (1 - p), 1e-6)
        node, bounds = np.zeros(len(rows), int), {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            here, best = np.flatnonzero(node == at), (1e-9, None)
            g, h = slope[here].sum(), bend[here].sum()
            for f, cuts in enumerate(edges):
                left_g = np.cumsum(np.bincount(binned[here, f], slope[here], len(cuts) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[here, f], bend[here], len(cuts) + 1))[:-1]
                left = np.clip(-left_g / (left_h + ridge), low, high)
                right = np.clip(-(g - left_g) / (h - left_h + ridge), low, high)
                gain = left_g**2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g**2 / (h + ridge)
                gain[(left_h < least) | (h - left_h < least) | (signs[f] * (right - left) < 0)] = 0
                if len(cuts) and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = (gain[cut], (f, cut, (left[cut] + right[cut]) / 2))
            bounds[2 * at + 1] = bounds[2 * at + 2] = (low, high)
            if best[1] is None:
                node[here] = 2 * at + 1
                continue
            f, cut, middle = best[1]
            features[tree, at], thresholds[tree, at] = f, edges[f][cut]
            node[here] = 2 * at + 1 + (binned[here, f] > cut)
            if signs[f]:
                bounds[2 * at + 1 + (signs[f] < 0)] = (low, middle)
                bounds[2 * at + 1 + (signs[f] > 0)] = (middle, high)
        for leaf in range(inner + 1):
            here = node == inner + leaf
            low, high = bounds[inner + leaf]
            values[tree, leaf] = rate * np.clip(-slope[here].sum() / (bend[here].sum() + ridge), low, high)
        total += values[tree][node - inner]
    return Trees(features, thresholds, values, start)


def _counted(rows: DataFrame, schema) -> DataFrame:
    """Replace the column text by COUNTS and EXTRA."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_counts(t or "") for t in batch["text"]], columns=[*COUNTS, *EXTRA], index=batch.index)
            yield pd.concat([batch.drop(columns="text"), found], axis=1)

    return rows.mapInPandas(count, schema)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees to ``labels`` (doc_id, quality 0 or 1) of at most ``sample_rows`` of ``docs``.

    Without labels, every text gets the probability 0.99.
    """
    picked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")
    counts = ", ".join(f"{c} long" for c in (*COUNTS, *EXTRA))
    rows = _counted(sample, f"quality long, {counts}").toPandas()
    signs = np.array(list(STATISTICS.values()))
    if rows.empty:
        return Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), float(np.log(99)))
    return fit_trees(_statistics(rows[[*COUNTS, *EXTRA]].to_numpy()), rows["quality"].to_numpy(float), signs)


def judge_quality(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """The input rows with COUNTS, base_failed, quality_score and kept, which replace columns of those names.

    base_failed: fewer than LEAST_WORDS words, or more than MOST_REPEATED of them in repeated 3-word windows. kept:
    not base_failed, and the trees give at least 0.5. A null or empty text has no words and fails.
    """
    rows = packed(docs, text=text)
    outputs = [*COUNTS, "base_failed", "quality_score", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counts = np.array([text_counts(t.as_py() or "") for t in batch.column("text")], np.int64).reshape(len(batch), -1)
            out = pd.DataFrame(counts[:, : len(COUNTS)], columns=COUNTS)
            failed = (out["n_words"] < LEAST_WORDS) | (out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
            score = trees.score(_statistics(counts))
            judged = pa.RecordBatch.from_pandas(out.assign(base_failed=failed, quality_score=score, kept=~failed & (score >= 0.5)), preserve_index=False)
            yield pa.RecordBatch.from_arrays([batch.column(ROW), *judged.columns], [ROW, *judged.schema.names])

    kinds = {**dict.fromkeys(COUNTS, "long"), "base_failed": "boolean", "quality_score": "double", "kept": "boolean"}
    schema = rows.select(ROW, *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]).schema
    return unpacked(rows.mapInArrow(judge, schema), docs.columns, outputs)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``, with trees fitted to ``labels``."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    judged = judge_quality(docs, learn_quality(docs, read_table(spark, base_dir, "labels")))
    return judged.drop("text")
