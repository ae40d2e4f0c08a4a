"""Document quality learned from preferences between documents (Bradley-Terry).

Of two labelled documents, the better one is preferred with a probability that grows with
the difference of their scores; a score is a weighted sum of features of the text. The
weights minimise the logistic loss on feature differences of preference pairs. All labelled
documents are dealt to groups, and in its group each good one is compared with each bad one.
The cut between good and bad is a quantile of the scores: the share of bad documents among
the labelled ones. Scores are then scaled so that the cut has a fixed value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.functions.ordered import rank_in_groups
from isoforge.llm.vocab_chunks import texts_as_bytes
from isoforge.llm.words import hash_words
from isoforge.session import cut_lineage

# Labelled documents of a group, and how many of them are at least good, and bad, on average.
GROUP_ROWS = 1000
GROUP_KIND_ROWS = 20
# The weight of the penalty on large weights.
PENALTY = 1e-3
# Texts measured at a time.
MEASURED_TEXTS = 1000

# Kinds of bytes whose share in a text is a feature.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "mark": b"!?",
    "quote": b"\"'()-",
    "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
}
_MEMBER = np.array([[byte in kind for byte in range(256)] for kind in KINDS.values()])


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of byte kinds, length, and how words repeat."""
    data, ends = texts_as_bytes(column)
    words, offsets = hash_words(column)
    n_bytes, n_words = np.maximum(np.diff(ends), 1), np.maximum(np.diff(offsets), 1)

    def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])

    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    shares = [per_text(member[data], ends) / n_bytes for member in _MEMBER]
    distinct = per_text(new, offsets)
    # Distinct words grow slower than a text, so they are compared on a logarithmic scale.
    columns = [
        *np.sqrt(shares),
        np.log1p(np.diff(ends)),
        np.log(n_bytes / n_words),
        np.sqrt(per_text(again, offsets) / n_words),
        np.log1p(distinct) / np.log1p(n_words),
        np.diff(offsets) == 0,
    ]
    return np.stack(columns, axis=1).astype(np.float64)


@dataclass
class QualityModel:
    mean: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float
    cut_score: float

    def score(self, measured: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; a document at the cut has ``cut_score``."""
        raw = (measured - self.mean) @ self.weights
        shift = np.log(self.cut_score / (1 - self.cut_score))
        return 1 / (1 + np.exp(-np.clip((raw - self.cut) * self.scale + shift, -500, 500)))


def compare_group(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The number of pairs of a good and a bad document, and the sums over them of the first and
    second derivatives of the loss, as one row of numbers."""
    better, worse = x[good], x[~good]
    slope, bend = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    for at in range(0, len(better), GROUP_ROWS):
        part = better[at : at + GROUP_ROWS]
        lost = 1 / (1 + np.exp(np.clip((part @ weights)[:, None] - (worse @ weights)[None], -500, 500)))
        slope += worse.T @ lost.sum(axis=0) - part.T @ lost.sum(axis=1)
        curve = lost * (1 - lost)
        both = part.T @ curve @ worse
        bend += (part.T * curve.sum(axis=1)) @ part + (worse.T * curve.sum(axis=0)) @ worse - both - both.T
    return np.concatenate([[len(better) * len(worse)], slope, bend.reshape(-1)])


def fit_preferences(known: DataFrame, cut_score: float = 0.7) -> QualityModel:
    """Learn weights from all documents in ``known`` (id, good, measured), by Newton's method.

    Without both kinds of documents nothing can be preferred: all scores are then those of
    the kind there is.
    """
    width = len(KINDS) + 5
    feature = [F.col("measured")[i] for i in range(width)]
    totals = known.agg(F.count("*"), F.count_if("good"), *map(F.avg, feature), *map(F.stddev_pop, feature)).first()
    n, n_good = totals[:2]
    if n_good in (0, n):
        side = 1.0 if n_good == n else -1.0
        return QualityModel(np.zeros(width), np.zeros(width), -side, 1.0, cut_score)
    # Sums over tasks come in any order, which shows in the last digits; these are dropped.
    mean, spread = np.round(np.array(totals[2:], float), 9).reshape(2, width) + [[0], [1e-6]]
    groups = max(n // GROUP_ROWS, 1)
    # If one kind is rare, its documents are in several groups.
    rare = min(n_good, n - n_good)
    copies = min(-(-GROUP_KIND_ROWS * groups // rare), groups)
    times = F.when(F.col("good") == F.lit(n_good == rare), copies).otherwise(1)
    copy = F.explode(F.sequence(F.lit(0), times - 1)).alias("copy")
    dealt = cut_lineage(known.select("id", "good", "measured", copy).select(F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(groups)).alias("group"), "good", "measured"))

    def scaled(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        return (np.array(column.to_pylist(), float).reshape(-1, width) - mean) / spread

    weights = np.zeros(width)
    for _ in range(30):

        def compare(table: pa.Table) -> pa.Table:
            sums = compare_group(scaled(table.column("measured")), table.column("good").to_numpy(), weights)
            return pa.table({"place": pa.array(np.arange(len(sums))), "value": sums})

        parts = dealt.groupBy("group").applyInArrow(compare, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        sums = np.array([r["value"] for r in sorted(parts.collect())])
        slope, bend = sums[1 : width + 1] / sums[0], sums[width + 1 :].reshape(width, width) / sums[0]
        step = np.linalg.solve(bend + PENALTY * np.eye(width), slope + PENALTY * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    weights = np.round(weights, 9)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(scaled(batch.column(0)) @ weights)], names=["raw"])

    ranked = rank_in_groups(known.select("measured").mapInArrow(judge, "raw double").withColumn("all", F.lit(0)), ["all"], [F.col("raw")])
    place = (n - n_good) / n * (n - 1)
    cut = ranked.filter(F.col("_rank").isin(int(np.floor(place)), int(np.ceil(place)))).agg((F.min("raw") + F.max("raw")) / 2).first()[0]
    return QualityModel(mean, weights / spread, cut, 1.0, cut_score)


def train(docs: DataFrame, labels: DataFrame, cut_score: float = 0.7, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model on all labelled documents (1 good, 0 bad).

    Rows with a null id, label or text take no part. Texts are measured before they meet their
    labels, so that only features are shuffled.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, MEASURED_TEXTS):
                part = batch.slice(at, MEASURED_TEXTS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(features(part.column(1))))], names=["id", "measured"])

    measured = texts.mapInArrow(kernel, f"id {texts.schema['id'].dataType.simpleString()}, measured array<double>")
    return fit_preferences(cut_lineage(measured.join(known, "id").select("id", "good", "measured")), cut_score)


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``score``. A null text is scored as an empty one."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, MEASURED_TEXTS):
                part = batch.slice(at, MEASURED_TEXTS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(features(part.column(1))))], names=[id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(kernel, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
