"""Candidate contigs: import, weighting, depth filter, overlap trimming, distances,
clustering, cluster checks and cluster statistics.

A sample's candidates are a few hundred contigs at most, so per-sample work on contig
pairs and clusters is bounded; the k-mer work behind the distances is not. Sequences are
dealt to tasks whole or, for large samples, as stretches whose k-mers share a minimizer, so
about one byte is shuffled per base; a task then counts the k-mers that its contigs share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from isoforge.functions.columns import file_name, path_part
from isoforge.session import cut_lineage, spread
from isoforge.functions.kmers import batch_windows, kmer_slots, string_buffers

CONTIG_KEY = ["library_ID", "sample", "assembler", "subset", "rec_no"]


def fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column, so tables derived from the same input join unambiguously."""
    return df.toDF(*df.columns)
ASSEMBLY_KEY = ["library_ID", "sample", "assembler", "subset"]

CLUSTER_WEIGHT_TAG = "Autocycler_cluster_weight="
CONSENSUS_WEIGHT_TAG = "Autocycler_consensus_weight="


def ingest_contigs(records: DataFrame) -> DataFrame:
    """FASTA records of candidate assemblies with sample, assembler, subset and header
    attributes (``key=value`` words after the id; a repeated key keeps its first value)."""
    stem = F.regexp_extract(file_name("path"), r"^(.*)\.fasta\z", 1)
    words = F.filter(F.split("header", " "), lambda w, i: (i > 0) & (F.instr(w, "=") > 0))
    keys = F.transform(words, lambda w: F.substring_index(w, "=", 1))
    vals = F.transform(words, lambda w: F.regexp_extract(w, r"^[^=]*=(.*)\z", 1))
    df = records.select(
        path_part("path", 1).alias("library_ID"),
        path_part("path", 3).alias("sample"),
        F.regexp_extract(stem, r"^(.*)_([^_]*)\z", 1).alias("assembler"),
        F.regexp_extract(stem, r"^(.*)_([^_]*)\z", 2).alias("subset"),
        F.col("rec_no").cast("int").alias("rec_no"),
        F.regexp_extract("header", r"^>([^ ]*)", 1).alias("contig_id"),
        "header",
        keys.alias("_k"),
        vals.alias("_v"),
        "seq",
    )
    # Keep the first occurrence of each key.
    first = F.filter(
        F.arrays_zip(F.col("_k").alias("k"), F.col("_v").alias("v")),
        lambda e, i: F.array_position(F.col("_k"), e["k"]) == i + 1,
    )
    df = df.withColumn("attrs", F.map_from_entries(first)).drop("_k", "_v")
    depth_txt = F.regexp_replace(F.col("attrs")["depth"], r"x\z", "")
    depth = F.expr("try_cast(regexp_replace(attrs['depth'], 'x$', '') AS DOUBLE)")
    circ = F.col("attrs")["circular"]
    return df.select(
        *CONTIG_KEY[:4],
        "rec_no",
        "contig_id",
        "header",
        "attrs",
        F.when(depth_txt.isNotNull() & ~F.isnan(depth), depth).alias("depth"),
        F.when(circ.isin("true", "True"), F.lit(True)).when(circ.isin("false", "False"), F.lit(False)).alias("circular"),
        F.length("seq").alias("length"),
        "seq",
    )


def _weight(header: str, tag: str) -> F.Column:
    """The integer after ``tag`` in the header, else 1."""
    return F.coalesce(F.expr(f"try_cast(nullif(regexp_extract({header}, '{tag}([0-9]+)', 1), '') AS INT)"), F.lit(1))


def weight_circular_plasmids(contigs: DataFrame, weight: int = 3) -> DataFrame:
    """In plassembler files, tag circular contigs with a cluster weight right after their
    first 'circular=True' (case-sensitive), unless already tagged; then read the weight."""
    plas = file_name("path").startswith("plassembler") if "path" in contigs.columns else F.col("assembler").startswith("plassembler")
    h = F.col("header")
    tag = plas & h.contains("circular=True") & ~h.contains(CLUSTER_WEIGHT_TAG)
    new = F.when(tag, F.regexp_replace(h, r"^(.*?circular=True)", f"$1 {CLUSTER_WEIGHT_TAG}{weight}")).otherwise(h)
    out = contigs.withColumn("header", new)
    return out.withColumn("cluster_weight", _weight("header", CLUSTER_WEIGHT_TAG))


def weight_trusted_assemblers(contigs: DataFrame, weight: int = 2) -> DataFrame:
    """In canu and flye files, append a consensus weight to every header not yet tagged."""
    trusted = F.col("assembler").startswith("canu") | F.col("assembler").startswith("flye")
    h = F.col("header")
    new = F.when(trusted & ~h.contains(CONSENSUS_WEIGHT_TAG), F.concat(h, F.lit(f" {CONSENSUS_WEIGHT_TAG}{weight}"))).otherwise(h)
    out = contigs.withColumn("header", new)
    return out.withColumn("consensus_weight", _weight("header", CONSENSUS_WEIGHT_TAG))


def filter_contig_depth(contigs: DataFrame, min_depth_rel: float = 0.1) -> DataFrame:
    """Drop contigs whose depth is below ``min_depth_rel`` of their assembly's longest
    contig's depth (ties to the lowest rec_no); unknown depths stay."""
    ref = contigs.groupBy(*ASSEMBLY_KEY).agg(
        F.min(F.struct((-F.col("length")).alias("nl"), F.col("rec_no").alias("r"), F.col("depth").alias("d"))).alias("_ref")
    ).select(*ASSEMBLY_KEY, F.col("_ref.d").alias("_ref_depth"))
    joined = contigs.join(ref, ASSEMBLY_KEY)
    drop = F.col("depth").isNotNull() & F.col("_ref_depth").isNotNull() & (F.col("depth") < F.col("_ref_depth") * min_depth_rel)
    return joined.filter(~drop).drop("_ref_depth")


def _overlap_kernel(min_overlap: int):
    def trimmed_length(seq: bytes) -> int:
        n = len(seq)
        if n < 2 * min_overlap:
            return 0
        arr = np.frombuffer(seq, dtype=np.uint8)
        prefix = arr[:min_overlap]
        half_start = n - n // 2  # m <= n / 2  <=>  start p = n - m >= n - n // 2
        tail = arr[half_start:]
        if len(tail) < min_overlap:
            return 0
        win = np.lib.stride_tricks.sliding_window_view(tail, min_overlap)
        hits = np.nonzero((win == prefix).all(axis=1))[0] + half_start
        for p in hits:  # smallest start first = largest overlap
            m = n - p
            if m < min_overlap:
                break
            if np.array_equal(arr[p:], arr[:m]):
                return int(m)
        return 0

    return trimmed_length


def trim_overlaps(contigs: DataFrame, min_overlap: int = 51) -> DataFrame:
    """Remove the largest exact repeat m (min_overlap <= m <= length / 2) of a contig's
    start at its end; ``trimmed`` records m (0 when none)."""
    find = _overlap_kernel(min_overlap)
    fields = contigs.schema.fields

    def kernel(batches):
        for rb in batches:
            data, offsets = string_buffers(rb.column("seq"))
            m = np.array([find(data[offsets[i] : offsets[i + 1]].tobytes()) for i in range(rb.num_rows)], dtype=np.int32)
            yield rb.append_column("trimmed", pa.array(m))

    schema = T.StructType(list(fields) + [T.StructField("trimmed", T.IntegerType())])
    out = spread(contigs).mapInArrow(kernel, schema)
    out = out.withColumn("seq", F.expr("substring(seq, 1, length(seq) - trimmed)"))
    return out.withColumn("length", F.length("seq"))


# Bases of a sample whose k-mers are compared by one task; each takes about 100 bytes there.
TASK_BASES = 1 << 21


def number_samples(contigs: DataFrame, task_bases: int = TASK_BASES) -> DataFrame:
    """``contigs`` (library_ID, sample, cid, bases) with ``sid``, a number for the sample, and
    ``slots``, the number of tasks that its k-mers are dealt to."""
    own = Window.partitionBy("library_ID", "sample")
    slots = F.greatest(F.ceil(F.sum("bases").over(own) / task_bases), F.lit(1)).cast("int")
    return contigs.withColumns({"sid": F.min("cid").over(own), "slots": slots})


def deal_kmers(seqs: DataFrame, k: int, around: int = 0) -> DataFrame:
    """Sequences (sid, slots, cid, seq) as stretches (sid, slot, cid, at, seq) that bring equal
    k-mers of a sample, of either strand, to the same slot. ``at`` is a stretch's place in its
    sequence; each k-mer comes with ``around`` bases on both sides."""
    width = k + 2 * around

    def kernel(batches):
        for rb in batches:
            sid, slots, cid, texts = (rb.column(c).to_pylist() for c in ("sid", "slots", "cid", "seq"))
            for i, text in enumerate(texts):
                if text is None or len(text) < width:
                    continue
                slot = kmer_slots(np.frombuffer(text.encode(), np.uint8), k, slots[i])[around : len(text) - k + 1 - around]
                first = np.append(0, np.nonzero(np.diff(slot))[0] + 1)
                last = np.append(first[1:], len(slot)) - 1
                cut = [text[a : b + width] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                n = len(cut)
                columns = [pa.array([sid[i]] * n, pa.int64()), pa.array(slot[first]), pa.array([cid[i]] * n, pa.int64()), pa.array(first), pa.array(cut, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["sid", "slot", "cid", "at", "seq"])

    whole = seqs.filter("slots = 1").select("sid", F.lit(0).cast("long").alias("slot"), "cid", F.lit(0).cast("long").alias("at"), "seq")
    large = seqs.filter("slots > 1").select("sid", "slots", "cid", "seq")
    return whole.unionByName(large.mapInArrow(kernel, "sid long, slot long, cid long, at long, seq string"))


def per_slot(dealt: DataFrame, numbers: DataFrame, compare, schema: str) -> DataFrame:
    """``compare`` applied to the stretches of each slot. Sequences are small for the work that
    they make, so they are spread by the number of slots and not by their bytes."""
    slots = numbers.groupBy("sid").agg(F.max("slots").alias("slots")).agg(F.sum("slots")).first()[0] or 0
    tasks = max(slots, dealt.sparkSession.sparkContext.defaultParallelism)
    return dealt.repartition(tasks, "sid", "slot").groupBy("sid", "slot").applyInArrow(compare, schema)


def sorted_kmers(seqs: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every k-mer of some sequences, equal ones together: the number of each distinct k-mer,
    and the sequence, place and strand (forward or not) of each occurrence."""
    found = list(batch_windows(seqs, k))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    row, pos, forward = (np.concatenate([f[i] for f in found]) for i in (0, 1, 3))
    words = [np.concatenate(w) for w in zip(*(f[2] for f in found), strict=True)]
    order = np.lexsort(words[::-1])
    new = np.zeros(len(order), bool)
    for w in words:
        new[1:] |= w[order[1:]] != w[order[:-1]]
    return np.cumsum(new), row[order], pos[order], forward[order]


def count_shared(contig: np.ndarray, kmer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contigs, and for each two of them the number of distinct k-mers in both."""
    names, own = np.unique(contig, return_inverse=True)
    shared = np.zeros((len(names), len(names)), np.int64)
    # K-mers are numbered in order, so that a block of them is a table of bounded size.
    block = max((1 << 23) // max(len(names), 1), 1)
    for first in range(0, int(kmer[-1]) + 1 if len(kmer) else 0, block):
        a, b = np.searchsorted(kmer, [first, first + block])
        held = np.zeros((int(kmer[b - 1]) - first + 1, len(names)), np.float32)
        held[kmer[a:b] - first, own[a:b]] = 1
        shared += (held.T @ held).astype(np.int64)
    return names, shared


def contig_distances(contigs: DataFrame, k: int = 51, task_bases: int = TASK_BASES) -> DataFrame:
    """Directed share distances between every ordered pair of a sample's contigs:
    d_ab = 1 - |K(a) & K(b)| / |K(a)| over distinct canonical k-mers, and the
    symmetric distance max(d_ab, d_ba)."""
    sample = ["library_ID", "sample"]
    numbers = contigs.groupBy(*CONTIG_KEY).agg(F.sum(F.length("seq")).alias("bases")).withColumn("cid", F.monotonically_increasing_id())
    numbers = cut_lineage(number_samples(cut_lineage(numbers), task_bases).drop("bases").toDF(*(f"_{c}" for c in CONTIG_KEY), "cid", "sid", "slots"))
    numbered = contigs.select(*CONTIG_KEY, "seq").join(numbers, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTIG_KEY])

    def count(table: pa.Table) -> pa.Table:
        kmer, row, _, _ = sorted_kmers(table.column("seq").combine_chunks(), k)
        names, shared = count_shared(table.column("cid").to_numpy()[row], kmer)
        a, b = np.nonzero(shared)
        return pa.table({"_a": names[a], "_b": names[b], "_n": shared[a, b]})

    # A contig shares all of its k-mers with itself.
    parts = per_slot(deal_kmers(numbered, k), numbers, count, "_a long, _b long, _n long")
    shared = cut_lineage(parts.groupBy("_a", "_b").agg(F.sum("_n").alias("_shared")))
    ids = numbered.select(*sample, F.struct(*CONTIG_KEY[2:]).alias("a"), F.col("cid").alias("_a"))
    pairs = ids.join(fresh(ids).toDF(*sample, "b", "_b"), sample).filter(F.col("_a") != F.col("_b"))
    sizes = shared.filter(F.col("_a") == F.col("_b"))
    full = (
        pairs.join(fresh(shared), ["_a", "_b"], "left")
        .join(sizes.select("_a", F.col("_shared").alias("_sa")), "_a", "left")
        .join(sizes.select("_b", F.col("_shared").alias("_sb")), "_b", "left")
    )
    s = F.coalesce(F.col("_shared"), F.lit(0))
    d_ab = F.when(F.coalesce(F.col("_sa"), F.lit(0)) == 0, F.lit(1.0)).otherwise(1 - s / F.col("_sa"))
    d_ba = F.when(F.coalesce(F.col("_sb"), F.lit(0)) == 0, F.lit(1.0)).otherwise(1 - s / F.col("_sb"))
    return full.select(
        "library_ID",
        "sample",
        F.col("a.assembler").alias("a_assembler"),
        F.col("a.subset").alias("a_subset"),
        F.col("a.rec_no").alias("a_rec_no"),
        F.col("b.assembler").alias("b_assembler"),
        F.col("b.subset").alias("b_subset"),
        F.col("b.rec_no").alias("b_rec_no"),
        d_ab.alias("d_ab"),
        F.greatest(d_ab, d_ba).alias("distance"),
    ).transform(fresh)


CLUSTER_SCHEMA = "library_ID string, sample string, assembler string, subset string, rec_no int, cluster_id int"


def _median(values) -> float:
    v = sorted(values)
    n = len(v)
    return float(v[n // 2]) if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2.0


def upgma_clusters(members: pd.DataFrame, pairs: pd.DataFrame, cutoff: float) -> pd.DataFrame:
    """Average-linkage clusters of one sample's contigs, merged while the least average
    distance is under ``cutoff``, as the column ``cluster``."""
    members = members.sort_values(["assembler", "subset", "rec_no"]).reset_index(drop=True)
    ids = list(zip(members["assembler"], members["subset"], members["rec_no"]))
    index = {c: i for i, c in enumerate(ids)}
    n = len(ids)
    dist = np.ones((n, n))
    for a1, s1, r1, a2, s2, r2, d in pairs[["a_assembler", "a_subset", "a_rec_no", "b_assembler", "b_subset", "b_rec_no", "distance"]].itertuples(index=False):
        i, j = index.get((a1, s1, r1)), index.get((a2, s2, r2))
        if i is not None and j is not None:
            dist[i, j] = d
    clusters = [[i] for i in range(n)]
    sizes = np.ones(n)
    least = np.arange(n)
    active = np.ones(n, dtype=bool)
    d = dist.copy()
    d = (d + d.T) / 2 if not np.allclose(d, d.T) else d
    np.fill_diagonal(d, np.inf)
    while active.sum() > 1:
        live = np.nonzero(active)[0]
        sub = d[np.ix_(live, live)]
        iu = np.triu_indices(len(live), 1)
        vals = sub[iu]
        best = vals.min()
        if not best < cutoff:
            break
        ties = np.nonzero(vals == best)[0]
        xs, ys = live[iu[0][ties]], live[iu[1][ties]]
        lo = np.minimum(least[xs], least[ys])
        hi = np.maximum(least[xs], least[ys])
        pick = np.lexsort((hi, lo))[0]
        x, y = xs[pick], ys[pick]
        # Average linkage: the new cluster's mean distance to every other cluster.
        d[x, :] = (sizes[x] * d[x, :] + sizes[y] * d[y, :]) / (sizes[x] + sizes[y])
        d[:, x] = d[x, :]
        d[x, x] = np.inf
        sizes[x] += sizes[y]
        least[x] = min(least[x], least[y])
        clusters[x] = sorted(clusters[x] + clusters[y])
        active[y] = False
        d[y, :] = np.inf
        d[:, y] = np.inf
    cluster = np.zeros(n, dtype=np.int32)
    for number, i in enumerate(np.nonzero(active)[0], start=1):
        cluster[clusters[i]] = number
    return members[["library_ID", "sample", "assembler", "subset", "rec_no", "length"]].assign(cluster=cluster)


def close_groups(contigs: DataFrame, distances: DataFrame, cutoff: float) -> DataFrame:
    """``contigs`` with ``group``: contigs linked, directly or through others, by distances
    under ``cutoff``. Average linkage never merges across groups, as no pair is close there."""
    key = ["library_ID", "sample"]
    nodes = cut_lineage(contigs.select(*CONTIG_KEY, "length").withColumn("node", F.monotonically_increasing_id()))
    ends = [nodes.select(*key, *(F.col(c).alias(f"{e}_{c}") for c in CONTIG_KEY[2:]), F.col("node").alias(e)) for e in "ab"]
    links = distances.filter(F.col("distance") < cutoff)
    for e, end in zip("ab", ends, strict=True):
        links = links.join(end, [*key, *(f"{e}_{c}" for c in CONTIG_KEY[2:])])
    links = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = cut_lineage(nodes.select("node", F.col("node").alias("group")))
    while True:
        # Every contig takes the least group among its neighbours, and then that group's own.
        near = links.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        least = groups.join(near, "node", "left").select("node", F.least("group", "near").alias("least"), "group")
        onward = groups.select(F.col("node").alias("least"), F.col("group").alias("onward"))
        moved = cut_lineage(least.join(onward, "least").select("node", F.least("least", "onward").alias("new"), "group"))
        if moved.filter(F.col("new") != F.col("group")).isEmpty():
            return nodes.join(groups, "node").drop("node")
        groups = moved.select("node", F.col("new").alias("group"))


def cluster_contigs(contigs: DataFrame, distances: DataFrame, cutoff: float = 0.2) -> DataFrame:
    """Per sample, average-linkage (UPGMA) clusters of the contigs, one per replicon, numbered
    by falling median length, then least member.

    A sample is first split into groups that are close to each other; each group is clustered
    by one task, from its own contigs and distances.
    """
    key = ["library_ID", "sample", "group"]
    groups = close_groups(contigs, distances, cutoff)
    own = groups.select(*(F.col(c).alias(f"a_{c}" if c in CONTIG_KEY[2:] else c) for c in CONTIG_KEY), "group")
    other = groups.select(*(F.col(c).alias(f"b_{c}" if c in CONTIG_KEY[2:] else c) for c in CONTIG_KEY), "group")
    within = distances.join(own, own.columns[:-1]).join(other, other.columns)
    found = fresh(groups).groupBy(*key).cogroup(fresh(within).groupBy(*key)).applyInPandas(
        lambda m, p: upgma_clusters(m, p, cutoff).assign(group=m["group"].iat[0]) if len(m) else pd.DataFrame(columns=[*CONTIG_KEY, "length", "cluster", "group"]),
        "library_ID string, sample string, assembler string, subset string, rec_no int, length int, cluster int, group long",
    )
    found = cut_lineage(found)
    sizes = found.groupBy(*key, "cluster").agg(F.median("length").alias("median"), F.min(F.struct("assembler", "subset", "rec_no")).alias("least"))
    # A sample has a few dozen clusters.
    order = Window.partitionBy("library_ID", "sample").orderBy(F.desc("median"), "least")
    numbers = sizes.select(*key, "cluster", F.row_number().over(order).alias("cluster_id"))
    return found.join(numbers, [*key, "cluster"]).select(*CONTIG_KEY, "cluster_id")


def assemblies_per_sample(contigs: DataFrame) -> DataFrame:
    return contigs.select(*ASSEMBLY_KEY).distinct().groupBy("library_ID", "sample").agg(F.count("*").alias("assemblies"))


def qc_clusters(clusters: DataFrame, weighted: DataFrame, distances: DataFrame, contigs: DataFrame, cutoff: float = 0.2) -> DataFrame:
    """Pass or fail each cluster: support (assemblies, weighted by their largest cluster
    weight in it) against max(2, round(A / 4)) (1 for a single assembly), then failing
    clusters contained in another passing cluster."""
    a = assemblies_per_sample(contigs)
    min_asm = F.when(F.col("assemblies") == 1, F.lit(1)).otherwise(F.greatest(F.lit(2), F.round(F.col("assemblies") / 4, 0).cast("int")))
    w = clusters.join(weighted.select(*CONTIG_KEY, "cluster_weight"), CONTIG_KEY)
    per_asm = w.groupBy("library_ID", "sample", "cluster_id", "assembler", "subset").agg(F.max("cluster_weight").alias("_w"))
    support = per_asm.groupBy("library_ID", "sample", "cluster_id").agg(F.sum("_w").cast("long").alias("support"))
    support = support.join(a, ["library_ID", "sample"]).withColumn("_min", min_asm)
    support = support.withColumn("_ok", F.col("support") >= F.col("_min"))
    sizes = clusters.groupBy("library_ID", "sample", "cluster_id").agg(F.count("*").alias("_size"))
    ca = clusters.select("library_ID", "sample", F.col("assembler").alias("a_assembler"), F.col("subset").alias("a_subset"), F.col("rec_no").alias("a_rec_no"), F.col("cluster_id").alias("X"))
    cb = clusters.select("library_ID", "sample", F.col("assembler").alias("b_assembler"), F.col("subset").alias("b_subset"), F.col("rec_no").alias("b_rec_no"), F.col("cluster_id").alias("Y"))
    rev = distances.select(
        "library_ID", "sample",
        F.col("a_assembler").alias("b_assembler"), F.col("a_subset").alias("b_subset"), F.col("a_rec_no").alias("b_rec_no"),
        F.col("b_assembler").alias("a_assembler"), F.col("b_subset").alias("a_subset"), F.col("b_rec_no").alias("a_rec_no"),
        F.col("d_ab").alias("d_ba"),
    )
    akey = ["library_ID", "sample", "a_assembler", "a_subset", "a_rec_no"]
    bkey = ["library_ID", "sample", "b_assembler", "b_subset", "b_rec_no"]
    d = distances.join(rev, akey + bkey[2:]).join(ca, akey).join(cb, bkey).filter(F.col("X") != F.col("Y"))
    cont = d.groupBy("library_ID", "sample", "X", "Y").agg(
        F.count_if((F.col("d_ab") < cutoff) & (F.col("d_ab") < F.col("d_ba"))).alias("_hits")
    )
    sx = sizes.select("library_ID", "sample", F.col("cluster_id").alias("X"), F.col("_size").alias("_sx"))
    sy = sizes.select("library_ID", "sample", F.col("cluster_id").alias("Y"), F.col("_size").alias("_sy"))
    okx = support.select("library_ID", "sample", F.col("cluster_id").alias("X"), F.col("_ok").alias("_okx"))
    oky = support.select("library_ID", "sample", F.col("cluster_id").alias("Y"), F.col("_ok").alias("_oky"))
    contained = (
        cont.join(sx, ["library_ID", "sample", "X"]).join(sy, ["library_ID", "sample", "Y"])
        .join(okx, ["library_ID", "sample", "X"]).join(oky, ["library_ID", "sample", "Y"])
        .filter(F.col("_okx") & F.col("_oky") & (F.col("_hits") * 2 > F.col("_sx") * F.col("_sy")))
        .select("library_ID", "sample", F.col("X").alias("cluster_id"))
        .distinct()
        .withColumn("_contained", F.lit(True))
    )
    out = support.join(contained, ["library_ID", "sample", "cluster_id"], "left")
    reason = F.when(~F.col("_ok"), F.lit("too_few_assemblies")).when(F.col("_contained"), F.lit("contained"))
    return out.select("library_ID", "sample", "cluster_id", "support", reason.alias("fail_reason")).withColumn(
        "qc_pass", F.col("fail_reason").isNull()
    ).select("library_ID", "sample", "cluster_id", "support", "qc_pass", "fail_reason").transform(fresh)


def drop_length_outliers(members: DataFrame, mad_limit: int = 5) -> DataFrame:
    """Keep contigs within ``mad_limit`` median absolute deviations of their cluster's
    median length (only the median length itself when the deviation is 0)."""
    key = ["library_ID", "sample", "cluster_id"]
    med = members.groupBy(*key).agg(F.median("length").alias("_m"))
    with_m = members.join(med, key).withColumn("_dev", F.abs(F.col("length") - F.col("_m")))
    mad = with_m.groupBy(*key).agg(F.median("_dev").alias("_mad"))
    return with_m.join(mad, key).filter(F.col("_dev") <= F.col("_mad") * mad_limit).drop("_m", "_dev", "_mad")


def cluster_stats(verdicts: DataFrame, clusters: DataFrame, distances: DataFrame, kept: DataFrame) -> DataFrame:
    """Per sample: passing and failing cluster counts and, per passing cluster in
    cluster order, untrimmed size and largest distance, trimmed size, median and MAD."""
    key = ["library_ID", "sample", "cluster_id"]
    counts = verdicts.groupBy("library_ID", "sample").agg(
        F.count_if("qc_pass").cast("long").alias("pass_cluster_count"),
        F.count_if(~F.col("qc_pass")).cast("long").alias("fail_cluster_count"),
    )
    passing = verdicts.filter("qc_pass").select(*key)
    size = clusters.groupBy(*key).agg(F.count("*").cast("long").alias("usize"))
    ca = clusters.select("library_ID", "sample", F.col("assembler").alias("a_assembler"), F.col("subset").alias("a_subset"), F.col("rec_no").alias("a_rec_no"), F.col("cluster_id").alias("ca"))
    cb = clusters.select("library_ID", "sample", F.col("assembler").alias("b_assembler"), F.col("subset").alias("b_subset"), F.col("rec_no").alias("b_rec_no"), F.col("cluster_id").alias("cb"))
    within = (
        distances.join(ca, ["library_ID", "sample", "a_assembler", "a_subset", "a_rec_no"])
        .join(cb, ["library_ID", "sample", "b_assembler", "b_subset", "b_rec_no"])
        .filter(F.col("ca") == F.col("cb"))
        .groupBy("library_ID", "sample", F.col("ca").alias("cluster_id"))
        .agg(F.max("distance").alias("udist"))
    )
    med = kept.groupBy(*key).agg(F.count("*").cast("long").alias("tsize"), F.median("length").alias("tmed"))
    dev = kept.join(med, key).groupBy(*key).agg(F.median(F.abs(F.col("length") - F.col("tmed"))).alias("tmad"))
    per = (
        passing.join(size, key, "left").join(within, key, "left").join(med, key, "left").join(dev, key, "left")
        .select(
            *key,
            F.coalesce("usize", F.lit(0)).cast("long").alias("usize"),
            F.coalesce("udist", F.lit(0.0)).alias("udist"),
            F.coalesce("tsize", F.lit(0)).cast("long").alias("tsize"),
            F.col("tmed").cast("double").alias("tmed"),
            F.col("tmad").cast("double").alias("tmad"),
        )
    )
    lists = per.groupBy("library_ID", "sample").agg(F.sort_array(F.collect_list(F.struct("cluster_id", "usize", "udist", "tsize", "tmed", "tmad"))).alias("_c"))
    out = counts.join(lists, ["library_ID", "sample"], "left")
    arr = lambda f: F.coalesce(F.transform("_c", lambda s: s[f]), F.array().cast(T.ArrayType(T.LongType() if f in ("usize", "tsize") else T.DoubleType())))
    return out.select(
        "library_ID",
        "sample",
        "pass_cluster_count",
        "fail_cluster_count",
        arr("usize").alias("untrimmed_cluster_size"),
        arr("udist").alias("untrimmed_cluster_distance"),
        arr("tsize").alias("trimmed_cluster_size"),
        arr("tmed").alias("trimmed_cluster_median"),
        arr("tmad").alias("trimmed_cluster_mad"),
    )


def clustering_score(verdicts: DataFrame, clusters: DataFrame, distances: DataFrame, contigs: DataFrame) -> DataFrame:
    """Mean of size-weighted balance and tightness over each sample's passing clusters."""
    key = ["library_ID", "sample", "cluster_id"]
    passing = verdicts.filter("qc_pass").select(*key)
    members = clusters.join(passing, key, "left_semi")
    per_asm = members.groupBy(*key, "assembler", "subset").agg(F.count("*").alias("_n"))
    ones = per_asm.groupBy(*key).agg(F.count_if(F.col("_n") == 1).alias("_ones"))
    size = members.groupBy(*key).agg(F.count("*").alias("_w"))
    ca = clusters.select("library_ID", "sample", F.col("assembler").alias("a_assembler"), F.col("subset").alias("a_subset"), F.col("rec_no").alias("a_rec_no"), F.col("cluster_id").alias("ca"))
    cb = clusters.select("library_ID", "sample", F.col("assembler").alias("b_assembler"), F.col("subset").alias("b_subset"), F.col("rec_no").alias("b_rec_no"), F.col("cluster_id").alias("cb"))
    within = (
        distances.join(ca, ["library_ID", "sample", "a_assembler", "a_subset", "a_rec_no"])
        .join(cb, ["library_ID", "sample", "b_assembler", "b_subset", "b_rec_no"])
        .filter(F.col("ca") == F.col("cb"))
        .groupBy("library_ID", "sample", F.col("ca").alias("cluster_id"))
        .agg(F.max("distance").alias("_dmax"))
    )
    a = assemblies_per_sample(contigs)
    per = size.join(ones, key, "left").join(within, key, "left").join(a, ["library_ID", "sample"])
    balance = F.coalesce("_ones", F.lit(0)) / F.col("assemblies")
    tight = 1 - F.sqrt(F.coalesce("_dmax", F.lit(0.0)))
    per = per.select("library_ID", "sample", "_w", balance.alias("_b"), tight.alias("_t"))
    return per.groupBy("library_ID", "sample").agg(
        ((F.sum(F.col("_b") * F.col("_w")) / F.sum("_w") + F.sum(F.col("_t") * F.col("_w")) / F.sum("_w")) / 2).alias("overall_clustering_score")
    )


def rank_assemblers(named: DataFrame, contigs: DataFrame, clusters: DataFrame, verdicts: DataFrame, kept: DataFrame, subsets: int = 4) -> DataFrame:
    """Compare the assemblers in ``named``, all candidate contigs before any filter.

    An assembly is a sample's read subset with a contig in ``contigs``, those that pass the
    depth filter; every assembler gets ``subsets`` of each sample. A passing cluster is a
    replicon, recovered by an assembly that has exactly one contig of it in ``kept``."""
    sample, assembly = ["library_ID", "sample"], ["library_ID", "sample", "assembler", "subset"]
    samples = named.select(*sample).distinct().count()
    passing = verdicts.filter("qc_pass")
    replicons = passing.groupBy(*sample).agg(F.count("*").alias("replicons"))
    made = contigs.select(*assembly).distinct().join(replicons, sample, "left")
    made = made.groupBy("assembler").agg(F.count("*").alias("assemblies"), F.sum("replicons").alias("replicons"))
    single = kept.groupBy(*assembly, "cluster_id").count().filter(F.col("count") == 1).groupBy("assembler").agg(F.count("*").alias("recovered"))
    stray = clusters.join(passing, [*sample, "cluster_id"], "left_anti").groupBy("assembler").agg(F.count("*").alias("stray"))
    rows = named.select("assembler").distinct().join(made, "assembler", "left").join(single, "assembler", "left").join(stray, "assembler", "left")
    rows = rows.fillna(0, ["assemblies", "replicons", "recovered", "stray"])
    recovery = F.when(F.col("replicons") > 0, F.col("recovered") / F.col("replicons"))
    failed = subsets * samples - F.col("assemblies")
    return rows.select("assembler", "assemblies", failed.alias("failed"), "replicons", "recovered", recovery.alias("recovery"), "stray")
