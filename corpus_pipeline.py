"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, tables_folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.llm import exact_dedup, ngram_join, packing, personal_data, quality
from isoforge.llm.store import settle
from isoforge.sources.tables import read_table

# Documents below this score go; the model puts its cut between good and bad here.
MIN_QUALITY = 0.7


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``gone``; rows without an id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labels finds good. Unlabelled ones are scored like all
    others; rows without an id, which can't be told apart by their score, stay."""
    model = quality.train(docs, read_table(spark, root, "labels"), cut_score=MIN_QUALITY)
    return _without(docs, quality.score_documents(docs, model).filter(F.col("score") < MIN_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each component of texts that share most of their word runs. Texts
    without words and rows without an id stay."""
    alike = ngram_join.similar_texts(docs, size=5, percent=75)
    return _without(docs, alike.filter(F.col("doc_id") != F.col("component_id")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    hidden = personal_data.redact(docs, personal_data.train(docs))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096, end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", hide_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
