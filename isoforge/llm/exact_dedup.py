"""Exact duplicates: group by a 128-bit content hash, compare bytes inside each group.

Rows are grouped by (hash, text). The hash decides where a row goes and is compared first;
the text in the key keeps apart two texts that share a hash. Copies collapse to one
(largest id, count) entry on every map task before the shuffle, so a text that makes up a
third of the corpus sends one row per map task. The group's verdict then returns to its
rows by a join on digests alone, which adaptive execution can split where it is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> list[Column]:
    """Two independent 64-bit hashes of a text."""
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash128=content_hash) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts the
    row with the largest id stays. Rows without an id never outrank rows with one; a group
    of such rows only has a null keep_id and all of it stays, as does a row repeated with
    the same id and text. Other columns of ``docs`` are not read, whatever their names. An
    empty table gives an empty result. ``hash128`` may be replaced to test collisions.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    h1, h2 = hash128(text)
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), h1.alias("_h1"), h2.alias("_h2"))
    groups = rows.groupBy("_h1", "_h2", "_text").agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
    verdicts = groups.select("_h1", "_h2", F.sha2("_text", 256).alias("_sha"), "_keep", "_size")
    keyed = rows.select("_id", "_h1", "_h2", F.sha2("_text", 256).alias("_sha"))
    return keyed.join(verdicts, ["_h1", "_h2", "_sha"]).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_groups`` keeps, with all their columns."""
    gone = exact_groups(docs, id_col, text_col).filter(~F.col("kept")).select(F.col(id_col).alias("_gone_id"), F.col("text_sha256").alias("_gone_sha"))
    same = F.col(id_col).eqNullSafe(F.col("_gone_id")) & (F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256) == F.col("_gone_sha"))
    return docs.join(gone, same, "left_anti")
