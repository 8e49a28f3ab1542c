"""A training corpus from raw documents, in five stages that each write their result.

Toxic documents go, one document of each group of near copies stays, personal data is replaced by its kind,
sources are mixed to target weights, and the texts become token ids. All stages but the last return the columns
they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import mixing, neardup, pieces, privacy, rows, toxicity
from clicktide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches 0.5; documents without text stay."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, base_dir, "labels").where(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; rows without an id all stay.

    Of several rows with that id, the one whose text comes first in order stays.
    """
    kept = neardup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    first = F.min(F.struct("text", F.struct(*docs.columns).alias("row"))).alias("first")
    once = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("first.row.*")
    return once.unionByName(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters again; null texts stay null."""
    found = privacy.find_personal_data(docs, privacy.learn_span_classifier(docs))
    clean = found.withColumn("text", privacy.redact(F.col("text"), F.col("personal_data")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs as the square root of its size, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every text."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs, model).select("doc_id", "source", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read back."""
    docs = rows.documents(spark, base_dir)
    for name, stage in STAGES:
        docs = rows.saved(stage(spark, docs, base_dir), name)
    return docs
