"""The operators applied to a folder of tables, with the columns that reports need.

Each job takes (spark, tables_folder) and reads its table whole. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.llm import byte_bpe, exact_dedup, line_dedup, ngram_join, packing, personal_data, quality, suffix_dedup, token_files, url_filter, vector_dedup
from isoforge.session import run_dir
from isoforge.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), 4096, end_id=1)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many repeat earlier documents, and the hash of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and hashes of every document's ids, and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.decode_corpus(byte_bpe.encode_corpus(read_table(spark, root, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.98 and the vector that stays."""
    return vector_dedup.near_duplicates(read_table(spark, root, "embeddings"), 0.98)


def similar_text_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of texts that share three quarters of their 5-word runs."""
    return ngram_join.similar_texts(read_table(spark, root, "documents"), 5, 75)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.train(docs, labels.filter(~held_out), cut_score=0.7)
    scored = quality.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and hash of the pattern matches, and all spans."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written("patterns"), 256).alias("base_sha256"), written("spans").alias("spans"))


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per document, how many lie in repeated 400-byte strings, and the hash of the rest."""
    kept = suffix_dedup.drop_repeated_strings(read_table(spark, root, "documents"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address with the rule that settles it, or the verdict learned from those
    that rules settle."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)
