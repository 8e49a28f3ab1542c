"""Toxicity scores from a weighted lexicon, matched in one pass over each text by an Aho-Corasick automaton.

Text and lexicon are folded alike first: lower case, look-alike letters of other scripts and digits or signs
used as letters become one Latin letter. Lexicon terms match at the start of a word, so inflected forms count.
Matches inside an exception phrase (a harmless phrase that holds a term) do not count. The weights of the other
matches are summed and divided by the square root of the word count, and a logistic curve turns that into a score.

Terms, weights, exceptions and the curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.rows import documents, packed, sliced, unpacked
from clicktide.sources.tables import read_table

#: Latin letters with the Cyrillic and Greek letters, digits and signs that stand in for them. i, l and 1 are one letter.
LOOKALIKES = {
    "a": "аα4@", "b": "ьβ8", "c": "сϲ(", "d": "ԁ", "e": "еε3", "g": "ɡ9", "h": "һ", "i": "іιl1!|", "j": "ј",
    "k": "кκ", "m": "м", "n": "ո", "o": "оο0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "v": "ν", "w": "ԝ", "x": "хχ", "y": "уγ",
}
_FROM = "".join(LOOKALIKES.values())
_TO = "".join(letter * len(others) for letter, others in LOOKALIKES.items())
_FOLD = str.maketrans(_FROM, _TO)
_GAP = re.compile(r"[\W_]+")

#: Most labelled documents that the lexicon and the curve are learned from, picked by a hash of their id.
SAMPLE_ROWS = 20_000
#: Word starts of so many letters can be terms. A longer word is found by its start.
SHORTEST, LONGEST = 4, 14
#: Least separate uses in toxic documents, and how much more frequent than in harmless ones a term must be (as a logarithm,
#: after taking off two standard errors).
LEAST_USES, LEAST_WEIGHT = 3, 2.5


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, folded exception phrases, and the offset and slope of the logistic curve."""

    terms: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    offset: float = -2.0
    slope: float = 1.0


def fold(text: str) -> str:
    """Lower-case text with look-alikes replaced and one space for everything between words, also at both ends."""
    return f" {_GAP.sub(' ', text.lower().translate(_FOLD)).strip()} "


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.terms.items():
        found.add_word(f" {term}", (len(term) + 1, weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    found.make_automaton()
    return found


def evidence(text: str, automaton: ahocorasick.Automaton) -> float:
    """Logarithm of the summed weights of terms outside exception phrases, over the root of the word count."""
    folded = fold(text)
    hits, spared = [], []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            spared.append((end - length + 1, end))
        else:
            hits.append((end - length + 1, weight))
    total = sum(w for start, w in hits if not any(a <= start < b for a, b in spared))
    return math.log1p(100 * total / math.sqrt(max(1, folded.count(" ") - 1)))


def _with_evidence(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the column text by its evidence. The other columns never become Python values."""
    schema = rows.drop("text").withColumn("evidence", F.lit(0.0)).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon) if lexicon.terms else None
        for batch in sliced(batches):
            found = [evidence(t.as_py(), automaton) if automaton and t.as_py() else 0.0 for t in batch.column("text")]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield batch.select(kept).append_column("evidence", pa.array(found, pa.float64()))

    return rows.mapInArrow(measure, schema)


def _folded(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.translate(F.lower(text), _FROM, _TO), r"[^\p{L}\p{N}]+", " "))


def _starts(words: DataFrame) -> DataFrame:
    """A row for each start of a word that can be a term."""
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    return words.withColumn("_n", F.explode(lengths)).withColumn("term", F.expr("substring(word, 1, _n)"))


def _uses(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words (word, before, doc_id) of toxic documents, and the number of harmless documents by word."""
    split = F.split(_folded(F.col("text")), " ")
    pairs = F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))
    toxic = sample.where("toxic = 1").select("doc_id", split.alias("w")).select("doc_id", F.explode(pairs).alias("p")).select(
        "doc_id", "p.word", "p.before").where(f"length(word) >= {SHORTEST}").distinct()
    harmless = sample.where("toxic = 0").select(F.explode(F.array_distinct(split)).alias("word")).where(
        f"length(word) >= {SHORTEST}").groupBy("word").count()
    return toxic, harmless


def _curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Offset and slope of a logistic regression with evenly weighted classes, by Newton's method."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (p - y)) + ridge * np.array([0, beta[1]])
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([1e-9, ridge])
        step = np.linalg.solve(bend, slope)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, most_terms: int = 2_000) -> Lexicon:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text), at most ``sample_rows`` of them.

    A term is a word start that is clearly more frequent in toxic documents than in others, and more clearly so than
    shorter and longer starts of the same words. Its uses there count by documents or by words before it, whichever are fewer; so neither a word that one text repeats nor
    one of a text that was copied often counts more than once. The strongest ``most_terms`` terms are kept, and as
    many exception phrases: a harmless word before a term, often seen in harmless documents and never in toxic ones.
    Without examples of both classes the lexicon is empty and every score is the same.
    """
    picked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").cache()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return Lexicon({}, offset=0.0 if not sizes else (-4.0 if 0 in sizes else 4.0))

    toxic, harmless = _uses(sample)
    bad = toxic.groupBy("word").agg(F.count_distinct("doc_id").alias("docs"), F.count_distinct("before").alias("befores"))
    bad = _starts(bad.select("word", F.least("docs", "befores").alias("n"))).groupBy("term").agg(F.sum("n").alias("bad")).where(
        F.col("bad") >= LEAST_USES)
    fine = _starts(harmless).groupBy("term").agg(F.sum("count").alias("fine"))
    known = bad.join(fine, "term", "left").fillna(0, ["fine"])
    weight = F.log((F.col("bad") + 0.5) / sizes[1] * sizes[0] / (F.col("fine") + 0.5))
    sure = weight - 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("fine") + 0.5))
    strong = known.select("term", sure.alias("sure")).where(F.col("sure") >= LEAST_WEIGHT)
    chosen: dict[str, float] = {}
    for term, own in strong.orderBy(F.desc("sure"), F.length("term"), "term").limit(most_terms).collect():
        if not any(term.startswith(t) or t.startswith(term) for t in chosen):
            chosen[term] = own

    harmless_phrases = frozenset()
    if chosen:
        w = F.split(_folded(F.col("text")), " ")
        pairs = F.arrays_zip(w.alias("before"), F.slice(w, 2, F.size(w)).alias("word"))
        starts = F.array(*map(F.lit, sorted(chosen)))
        near = sample.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.*").where(
            F.exists(F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: F.substring("word", F.lit(1), n)), lambda t: F.array_contains(starts, t)))
        spared = near.groupBy("before", "word").agg(F.count("*").alias("n"), F.max("toxic").alias("toxic")).where("toxic = 0 and n >= 3 and before <> ''")
        found = spared.orderBy(F.desc("n"), "before", "word").limit(most_terms).collect()
        harmless_phrases = frozenset(f"{r['before']} {r['word']}" for r in found)
    lexicon = Lexicon(chosen, harmless_phrases)
    scored = _with_evidence(sample.select("toxic", "text"), lexicon).toPandas()
    sample.unpersist()
    offset, slope = _curve(scored["evidence"].to_numpy(), scored["toxic"].to_numpy())
    return Lexicon(chosen, harmless_phrases, offset, slope)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The input rows with score (0 to 1) and predicted (1 if score >= 0.5), which replace columns of those names.

    A null or empty text has no evidence and gets the score of a text without any term. Texts are scored whole.
    """
    keep = packed(docs, text=text)
    measured = _with_evidence(keep, lexicon)
    score = 1 / (1 + F.exp(-(F.lit(lexicon.offset) + lexicon.slope * F.col("evidence"))))
    scored = measured.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return unpacked(scored, docs.columns, ["score", "predicted"])


def held_out() -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, with a lexicon learned from the labels that are not held out."""
    docs = documents(spark, base_dir)
    lexicon = learn_lexicon(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
