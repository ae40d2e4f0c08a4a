"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Close vectors lie close on every random line, others only on some. Vectors are sorted on a
first line and cut into tiles; two tiles meet only where their ranges come within the
window. There, each vector is the centre of a window on every further line, and a pair that
shares enough windows is verified by its cosine. Window and count are set from the wanted
recall, not from the data. Equal vectors are one row from the start, and a task returns one
row per vector (its number of links and one of them), never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.links import components, local_roots
from isoforge.llm.ranks import rank_within
from isoforge.llm.store import settle

LINES = 16
TILE_VECTORS = 1024
# Half a window and half the first line's range, in standard deviations of the difference
# that a pair just at the threshold has on a line.
WINDOW, FIRST_WINDOW = 2.5, 4.5
# Pairs verified at a time.
VERIFIED_PAIRS = 1 << 16


def needed_collisions(recall: float, lines: int = LINES, window: float = WINDOW) -> int:
    """The count that pairs at the threshold reach with a chance of ``recall`` or more."""
    p = math.erf(window / math.sqrt(2))
    reached, count = 0.0, lines + 1
    while reached < recall and count > 0:
        count -= 1
        reached += math.comb(lines, count) * p**count * (1 - p) ** (lines - count)
    return count


def directions(dims: int) -> np.ndarray:
    """The first line and ``LINES`` further ones, as columns."""
    return np.random.default_rng(dims).standard_normal((dims, LINES + 1))


def _unit(vectors: pd.Series) -> np.ndarray:
    raw = np.array(vectors.to_list(), np.float64)
    # Scaled first, so that squares of very large or small numbers stay in range.
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors that share enough windows and reach the cosine."""
    lines = directions(left.shape[1])[:, 1:]
    half = WINDOW * math.sqrt(2 - 2 * threshold)
    a, b = (left @ lines).astype(np.float32), (right @ lines).astype(np.float32)
    count = np.zeros((len(a), len(b)), np.int8)
    for line in range(LINES):
        order = np.argsort(b[:, line])
        values = b[order, line]
        low, high = np.searchsorted(values, a[:, line] - half), np.searchsorted(values, a[:, line] + half, "right")
        place = np.empty(len(b), np.int64)
        place[order] = np.arange(len(b))
        count += (place >= low[:, None]) & (place < high[:, None])
    x, y = np.nonzero(count >= needed_collisions(recall))
    near = [np.einsum("ij,ij->i", left[x[i : i + VERIFIED_PAIRS]], right[y[i : i + VERIFIED_PAIRS]]) >= threshold for i in range(0, len(x), VERIFIED_PAIRS)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return x[near], y[near]


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.9999, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: ``id_col``, n_links, component_id, kept.

    Vectors with equal labels and a cosine of ``threshold`` or more are linked; ``recall`` is
    the chance to find a link just at the threshold, and closer ones are found more surely.
    A component is named by its least id, and that row is kept. A vector that is null, empty,
    zero or has null or non-finite components, or whose label is null, is linked with nothing.
    Repeated rows count as other vectors. Rows without an id take the component of equal
    vectors that have one and are never kept. An empty table gives an empty result.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    usable = F.col(label_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("vector"),
        F.concat_ws("/", F.col(label_col).cast("string"), F.size(vector_col)).alias("part"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    ).withColumns({"h1": F.xxhash64("part", "vector"), "h2": F.xxhash64(F.lit(1), "part", "vector")})
    named = rows.filter("usable").select("id", "part", "h1", "h2", "vector")
    classes = named.groupBy("part", "h1", "h2", "vector").agg(F.min("id").alias("first"), F.count("*").alias("size"))

    @F.pandas_udf("double")
    def first_line(vectors: pd.Series) -> pd.Series:
        places = [pd.Series(_unit(own) @ directions(dims)[:, 0], own.index) for dims, own in vectors.groupby(vectors.map(len))]
        return pd.concat(places).reindex(vectors.index) if places else pd.Series([], dtype=float)

    placed = rank_within(classes.withColumn("place", first_line("vector")), "part", ["place"])
    placed = settle(placed.withColumn("tile", F.floor(F.col("rank") / TILE_VECTORS)), "tiles")
    tiles = placed.groupBy("part", "tile").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    reach = FIRST_WINDOW * math.sqrt(2 - 2 * threshold)
    i, j = tiles.select("part", F.col("tile").alias("i"), F.col("high").alias("until")), tiles.select("part", F.col("tile").alias("j"), F.col("low").alias("since"))
    meetings = i.join(j, "part").filter((F.col("i") <= F.col("j")) & (F.col("since") - F.col("until") <= reach)).select("part", "i", "j")
    sides = meetings.withColumn("tile", F.col("i")).unionByName(meetings.filter("i < j").withColumn("tile", F.col("j")))

    def meet(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        a = np.nonzero(frame["tile"] == frame["i"])[0]
        b = a if frame["i"].iat[0] == frame["j"].iat[0] else np.nonzero(frame["tile"] == frame["j"])[0]
        unit = _unit(frame["vector"])
        x, y = similar_pairs(unit[a], unit[b], threshold, recall)
        x, y = a[x], b[y]
        x, y = x[x != y], y[x != y]
        size, links = frame["size"].to_numpy(), np.zeros(len(frame), np.int64)
        np.add.at(links, x, size[y])
        if b is not a:
            np.add.at(links, y, size[x])
        first = frame["first"].to_numpy()
        root = first[local_roots(len(frame), x, y)]
        return pd.DataFrame({"h1": frame["h1"], "h2": frame["h2"], "links": links, "a": first, "b": root})[links > 0]

    # Rows without any id can't name a component.
    met = placed.filter("first is not null").join(sides, ["part", "tile"]).groupBy("part", "i", "j").applyInPandas(meet, "h1 long, h2 long, links long, a long, b long")
    met = settle(met, "met_vectors")
    found = components(met).select(F.col("node").alias("first"), "component")
    links = met.groupBy("h1", "h2").agg(F.sum("links").alias("links"))
    known = placed.select("h1", "h2", "first", "size").join(links, ["h1", "h2"], "left").join(found, "first", "left")
    result = rows.select("id", "usable", "h1", "h2").join(known.withColumn("usable", F.lit(True)), ["usable", "h1", "h2"], "left")
    component = F.coalesce("component", "first", "id")
    return result.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("size", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
