"""Texts whose sets of word n-grams are alike, by vertical partitioning.

All n-grams stand in one global order, rare ones first, and the order is cut into
fragments. Two sets can only reach the threshold if they share enough n-grams in the first
part of their own order (their prefix). Each fragment counts these partial overlaps apart,
and their sum per pair names the candidates, which form groups. Within a group, all shared
n-grams are again taken fragment by fragment: each gives partial overlaps of all pairs at
once as a matrix product, and their sum decides exactly.

Equal sets are one node from the start. An n-gram that is frequent in prefixes ties its
texts to one of them, already in the map tasks, so that neither a frequent passage nor a
large group of near copies meets in one task or is written as pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.links import components, local_roots
from isoforge.llm.ranks import rank_within
from isoforge.llm.store import settle
from isoforge.llm.words import hash_shingles, hash_words, mix

# Least and most bits of an n-gram's hash that name its counter in the frequency table, and
# the bytes of text for which the table gets a counter. If too many rare n-grams share each
# counter, frequent ones don't stand out, get into prefixes and tie unlike texts together.
COUNTER_BITS = 21, 24
COUNTER_BYTES = 384
# N-grams of the whole order in a fragment; with fewer fragments, a pair has fewer partial counts.
FRAGMENT_NGRAMS = 2_000_000
# A set's prefix is longer than it must be by this part of the set.
SURPLUS = 10
# Texts from which on an n-gram ties its texts together instead of being counted for each pair.
FREQUENT_TEXTS = 48
# Members of a group in a block; two blocks are compared in one task.
BLOCK_TEXTS = 1024
# N-grams in one matrix product; those of few texts are counted pair by pair instead.
PRODUCT_NGRAMS = 2048
FEW_TEXTS = 16
# Texts whose n-grams are hashed at a time.
HASHED_TEXTS = 1000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The n-gram sets of all texts, with the row of the first one of each part."""
    for first in range(0, len(column), HASHED_TEXTS):
        yield first, hash_shingles(*hash_words(column.slice(first, HASHED_TEXTS)), size)


def _name(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    a, b = np.array([grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)]).astype(np.int64).tolist()
    return a, b


def counter_bits(n_bytes: int) -> int:
    """Bits of the frequency table for so many bytes of text."""
    return min(max(COUNTER_BITS[0], (n_bytes // COUNTER_BYTES).bit_length()), COUNTER_BITS[1])


def profile(rows: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Every text's set size and name (id, n, name1, name2), and how often n-grams occur.

    Hashed n-grams share counters, whose number grows with the texts up to a bound. They
    cover all texts.
    """
    slices = 16
    counters = 1 << counter_bits(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        columns = ["id", "n", "name1", "name2", "slice", "counts"]
        for batch in batches:
            for first, sets in _sets(batch.column(1), size):
                grams = np.concatenate(sets) & np.uint64(len(counts) - 1)
                np.add.at(counts, grams.astype(np.int64), np.uint32(1))
                names = np.array([_name(s) for s in sets], np.int64)
                none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(names[:, 0]), pa.array(names[:, 1]), *none], names=columns
                )
        none = [pa.nulls(slices, pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(slices), pa.int32()), pa.array([zlib.compress(c.tobytes(), 1) for c in np.split(counts, slices)])], names=columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([zlib.compress(t.tobytes(), 1) for t in totals.values()], pa.binary())], names=["slice", "counts"])

    both = settle(rows.mapInArrow(kernel, "id long, n long, name1 long, name2 long, slice int, counts binary"), "ngram_sets")
    parts = both.filter("slice is not null").select("slice", "counts").repartition(slices, "slice").mapInArrow(add, "slice int, counts binary")
    counts = np.zeros((slices, counters // slices), np.int64)
    for part in parts.collect():
        counts[part["slice"]] = np.frombuffer(zlib.decompress(part["counts"]), np.int64)
    return both.filter("slice is null").select("id", "n", "name1", "name2"), counts.reshape(-1)


def _tie(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tied nodes, their roots) of nodes that are held together by common keys."""
    names, at = np.unique(nodes, return_inverse=True)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    roots = local_roots(len(names), at[order[1:]][same], at[order[:-1]][same])
    moved = np.nonzero(roots != np.arange(len(names)))[0]
    return names[moved], names[roots[moved]]


def _partial_overlaps(keys: np.ndarray, nodes: np.ndarray, lengths: np.ndarray, percent: int) -> pd.DataFrame:
    """How many keys each pair of nodes has in common; pairs of too different sizes are left out."""
    order = np.argsort(keys, kind="stable")
    keys, nodes, lengths = keys[order], nodes[order], lengths[order]
    names, first, at = np.unique(nodes, return_index=True, return_inverse=True)
    lengths = lengths[first]
    met = [np.zeros(0, np.int64)]
    for step in range(1, FREQUENT_TEXTS):
        same = np.nonzero(keys[step:] == keys[:-step])[0]
        if not len(same):
            break
        x, y = np.minimum(at[same], at[same + step]), np.maximum(at[same], at[same + step])
        alike = 100 * np.minimum(lengths[x], lengths[y]) >= percent * np.maximum(lengths[x], lengths[y])
        met.append((x * len(names) + y)[alike])
    pairs, common = np.unique(np.concatenate(met), return_counts=True)
    x, y = np.divmod(pairs, max(1, len(names)))
    return pd.DataFrame({"a": names[x], "b": names[y], "common": common, "needed": 1 + np.minimum(lengths[x], lengths[y]) // SURPLUS})


def candidate_groups(rows: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """(node, component) of the sets, by ``name1``, that may reach ``percent``.

    A set's prefix is so long that two sets which reach ``percent`` have a tenth of the
    smaller one's n-grams in common there. Partial overlaps of the fragments are summed per
    pair to see that. An n-gram in the prefixes of many texts ties all of them instead.
    """
    rank, order = np.empty(len(counts), np.uint32), np.argsort(counts, kind="stable")
    rank[order] = np.arange(len(counts), dtype=np.uint32)
    # Fragments are ranges of the order that hold equally many n-grams.
    total = np.cumsum(counts[order])
    cuts = np.unique(np.searchsorted(total, np.arange(FRAGMENT_NGRAMS, int(total[-1]), FRAGMENT_NGRAMS))).astype(np.uint64)
    bits = len(counts).bit_length() - 1
    shift, low = np.uint64(64 - bits), np.uint64(len(counts) - 1)
    table = rows.sparkSession.sparkContext.broadcast((rank, cuts))

    def parts(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
        """(fragment, keys, columns) of postings."""
        order = np.argsort(keys)
        edges = np.searchsorted(keys[order] >> shift, table.value[1])
        for fragment, own in enumerate(np.split(order, edges)):
            if len(own):
                own = np.sort(own)
                yield fragment, keys[own].astype(np.int64), *(c[own] for c in columns)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = table.value[0]
        for batch in batches:
            held: dict[int, np.ndarray] = {}
            sizes: list[int] = []
            for _, sets in _sets(batch.column(0), size):
                for grams in sets:
                    node = _name(grams)[0]
                    if len(grams) and node not in held:
                        place = (rank[(grams & low).astype(np.int64)].astype(np.uint64) << shift) | (grams >> np.uint64(bits))
                        length = len(grams) - -(-len(grams) * percent // 100) + 1 + len(grams) // SURPLUS
                        held[node] = np.partition(place, length - 1)[:length]
                        sizes.append(len(grams))
            if not held:
                continue
            keys = np.concatenate(list(held.values()))
            each = [len(k) for k in held.values()]
            nodes, lengths = np.repeat(np.fromiter(held, np.int64, len(held)), each), np.repeat(np.array(sizes), each)
            # A frequent n-gram leaves with one of its texts; the others are tied to that one here.
            _, first, at, texts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            frequent = texts[at] > FREQUENT_TEXTS
            tied, roots = _tie(keys[frequent], nodes[frequent])
            first = first[texts > FREQUENT_TEXTS]
            out = [(f, "counted", *rest) for f, *rest in parts(keys[~frequent], nodes[~frequent], lengths[~frequent])]
            out += [(f, "frequent", *rest, rest[1]) for f, *rest in parts(keys[first], nodes[first])]
            out += [(TaskContext.get().partitionId() % (len(table.value[1]) + 1), "tied", tied, roots, roots)]
            kinds = [pa.int32(), pa.string(), *[pa.list_(pa.int64())] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["fragment", "kind", "keys", "nodes", "lengths"])

    def meet(fragment: pd.DataFrame) -> pd.DataFrame:
        def all_of(kind: str) -> list[np.ndarray]:
            own = fragment[fragment["kind"] == kind]
            return [np.concatenate([np.zeros(0, np.int64), *own[c]]) for c in ("keys", "nodes", "lengths")]

        keys, nodes, lengths = all_of("counted")
        leaders, leading, _ = all_of("frequent")
        _, at, texts = np.unique(keys, return_inverse=True, return_counts=True)
        frequent = (texts[at] > FREQUENT_TEXTS) | np.isin(keys, leaders)
        ties = [_tie(np.concatenate([keys[frequent], leaders]), np.concatenate([nodes[frequent], leading])), all_of("tied")[:2]]
        tied = pd.DataFrame({"a": np.concatenate([t[0] for t in ties]), "b": np.concatenate([t[1] for t in ties]), "common": 0, "needed": 0})
        return pd.concat([tied, _partial_overlaps(keys[~frequent], nodes[~frequent], lengths[~frequent], percent)])

    postings = rows.select("text").mapInArrow(prefixes, "fragment int, kind string, keys array<long>, nodes array<long>, lengths array<long>")
    overlaps = postings.groupBy("fragment").applyInPandas(meet, "a long, b long, common long, needed long")
    return components(overlaps.groupBy("a", "b").agg(F.sum("common").alias("common"), F.min("needed").alias("needed")).filter("common >= needed"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections, summed over fragments of the n-gram order."""
    n = len(sets)
    grams, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    few = texts[column] <= FEW_TEXTS
    total = np.zeros(n * n, np.float32)
    a, c = row[few], column[few]
    for step in range(1, FEW_TEXTS):
        meets = c[step:] == c[:-step]
        if not meets.any():
            break
        total += np.bincount(a[:-step][meets] * n + a[step:][meets], minlength=n * n).astype(np.float32)
    total = total.reshape(n, n)
    total += total.T
    row, column = row[~few], np.unique(column[~few], return_inverse=True)[1]
    for first in range(0, int(column.max(initial=-1)) + 1, PRODUCT_NGRAMS):
        own = slice(*np.searchsorted(column, [first, first + PRODUCT_NGRAMS]))
        held = np.zeros((n, PRODUCT_NGRAMS), np.float32)
        held[row[own], column[own] - first] = 1
        total += held @ held.T
    return total


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_shingles, component_id.

    Texts are linked when ``100 * intersection >= percent * union`` of their sets of
    ``size``-word runs, A-Z counting as a-z; a shorter text is one run. A component has the
    least id reachable over links. Texts without words have an empty set and are linked with
    nothing. Rows repeated with one id share its component. A row without an id takes
    the component of equal sets that have one, else null. Other columns are not read, and an
    empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets, counts = profile(rows, size)
    classes = settle(sets.filter("n > 0").groupBy("name1", "name2").agg(F.min("id").alias("first")), "equal_sets")
    groups = candidate_groups(rows, counts, size, percent) if counts.any() else None
    result = sets.join(classes, ["name1", "name2"], "left")
    if groups is not None:
        links = _links_within(rows, classes, groups, size, percent)
        found = components(links).withColumnRenamed("node", "first")
        result = result.join(found, "first", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))


def _links_within(rows: DataFrame, classes: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): for every linked text, a link to the least member that it reaches in its task."""
    members = classes.filter("first is not null").join(groups.withColumnRenamed("node", "name1"), "name1").select("component", "first", "name1")
    blocks = rank_within(members, "component", ["first"]).withColumn("block", F.floor(F.col("rank") / BLOCK_TEXTS))
    sizes = blocks.groupBy("component").agg(F.max("block").alias("last"))
    # Every pair of blocks of a group meets in one task.
    tasks = blocks.join(sizes, "component").withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    tasks = tasks.select("component", "first", "name1", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [s for _, part in _sets(pa.array(group["text"], pa.string()), size) for s in part]
        # An id may be repeated with another text.
        own = [k for k, s in enumerate(sets) if _name(s)[0] == group["name1"].iat[k]]
        sets, ids = [sets[k] for k in own], group["first"].to_numpy()[own]
        order = np.argsort(ids)
        sets, ids = [sets[k] for k in order], ids[order]
        common = overlaps(sets)
        lengths = np.array([len(s) for s in sets], np.float64)
        a, b = np.nonzero(100 * common >= percent * (lengths[:, None] + lengths - common))
        roots = local_roots(len(ids), a, b)
        moved = np.nonzero(ids[roots] != ids)[0]
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    texts = tasks.join(rows.withColumnRenamed("id", "first"), "first")
    return texts.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
