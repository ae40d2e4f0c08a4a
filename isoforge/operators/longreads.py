"""Long-read filtering, statistics, k-mer work and subsampling.

Scoring runs as a NumPy kernel over Arrow batches (prefix sums of base accuracies give
every 250-base window mean in one pass). Rankings within a run are range-partitioned, so a
run with a large share of the reads is ranked by many tasks; they work on narrow
(run, read_ord, length, score) rows and the sequences are joined back afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from isoforge.functions.ordered import rank_in_groups
from isoforge.session import spread
from isoforge.functions.kmers import chunks, count_partials, decode, kmer_counts, string_buffers, word_columns

# Accuracy of each Phred+33 quality character: 1 - 10^(-q/10).
_ACC = np.zeros(256, dtype=np.float64)
for _c in range(33, 127):
    _ACC[_c] = 1.0 - 10.0 ** (-(_c - 33) / 10.0)


def accuracy_scores(qual: pa.Array, window: int):
    """Mean accuracy, worst window mean (the read's mean when shorter than ``window``)
    and length of each read of a batch. Reads are scored some at a time, as each base takes
    dozens of bytes meanwhile."""
    data, offsets = string_buffers(qual)
    lengths = np.diff(offsets)
    mean, worst = np.empty(len(lengths)), np.empty(len(lengths))
    for a, b in chunks(lengths):
        mean[a:b], worst[a:b] = _scores(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], window)
    return mean, worst, lengths


def _scores(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)
    acc = _ACC[data]
    cs = np.concatenate([[0.0], np.cumsum(acc)])
    total = cs[offsets[1:]] - cs[offsets[:-1]]
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(lengths > 0, total / np.maximum(lengths, 1), np.nan)
    worst = mean.copy()
    longer = np.nonzero(lengths >= window)[0]
    if len(longer):
        nwin = lengths[longer] - window + 1
        rep = np.repeat(longer, nwin)
        first = np.cumsum(nwin) - nwin
        pos = np.arange(int(nwin.sum())) - np.repeat(first, nwin)
        starts = offsets[rep] + pos
        # Subtract each read's base before differencing to keep window sums exact enough.
        base = np.repeat(cs[offsets[longer]], nwin)
        sums = (cs[starts + window] - base) - (cs[starts] - base)
        worst_w = np.minimum.reduceat(sums / window, first)
        worst[longer] = worst_w
    return mean, worst


def score_long_reads(reads: DataFrame, window: int = 250) -> DataFrame:
    """Per non-empty read: mean accuracy, worst-window accuracy and the ranking score
    sqrt(mean * len / (len + 5000)) * (2 + min(worst / mean, 1)) / 3, rounded to 9 places."""
    schema = T.StructType(
        [
            T.StructField("run", T.StringType()),
            T.StructField("read_ord", T.LongType()),
            T.StructField("length", T.IntegerType()),
            T.StructField("mean_accuracy", T.DoubleType()),
            T.StructField("worst_window", T.DoubleType()),
        ]
    )

    def kernel(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            mean, worst, lengths = accuracy_scores(rb.column("qual"), window)
            yield pa.RecordBatch.from_arrays(
                [rb.column("run"), rb.column("read_ord"), pa.array(lengths.astype(np.int32)), pa.array(mean), pa.array(worst)],
                schema=pa.schema(
                    [
                        pa.field("run", rb.schema.field("run").type),
                        pa.field("read_ord", pa.int64()),
                        pa.field("length", pa.int32()),
                        pa.field("mean_accuracy", pa.float64()),
                        pa.field("worst_window", pa.float64()),
                    ]
                ),
            )

    scored = spread(reads.filter(F.length("seq") > 0).select("run", "read_ord", "qual")).mapInArrow(kernel, schema)
    m, w, ln = F.col("mean_accuracy"), F.col("worst_window"), F.col("length")
    score = F.sqrt(m * ln / (ln + 5000)) * (2 + F.least(w / m, F.lit(1.0))) / 3
    return scored.withColumn("score", F.round(score, 9))


def long_read_qc(reads: DataFrame, min_length: int = 1000, keep_percent: int = 95, window: int = 250) -> DataFrame:
    """Drop reads under ``min_length``; then per run keep the best-scoring reads while
    the bases ranked ahead stay under ``keep_percent`` of the run's valid bases (the
    read that crosses the line stays). Returns run, read_ord, read_id, length, score."""
    totals = reads.groupBy("run").agg(F.sum(F.length("seq")).cast("long").alias("_total"))
    long_enough = reads.filter(F.length("seq") >= min_length)
    scored = score_long_reads(long_enough, window).select("run", "read_ord", "length", "score")
    ranked = rank_in_groups(scored, ["run"], [F.col("score").desc(), F.col("read_ord").asc()], value="length")
    kept = ranked.join(totals, "run").filter(F.col("_before") * 100 < F.col("_total") * keep_percent)
    ids = reads.select("run", "read_ord", "read_id")
    return kept.join(ids, ["run", "read_ord"]).select("run", "read_ord", "read_id", "length", "score")


def kept_long_reads(reads: DataFrame, **kw) -> DataFrame:
    """The full rows (sequence included) of the reads ``long_read_qc`` keeps."""
    kept = long_read_qc(reads, **kw).select("run", "read_ord")
    return reads.join(kept, ["run", "read_ord"], "left_semi")


def read_stats(kept: DataFrame) -> DataFrame:
    """Count, bases and N50 of each run's kept reads, from a length histogram."""
    hist = kept.groupBy("run", "length").agg(F.count("*").alias("_n"))
    hist = hist.withColumn("_b", F.col("length").cast("long") * F.col("_n"))
    down = Window.partitionBy("run").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_b").over(down))
    totals = hist.groupBy("run").agg(F.sum("_n").cast("long").alias("input_read_count"), F.sum("_b").cast("long").alias("input_read_bases"))
    joined = hist.join(totals, "run")
    n50 = joined.filter(F.col("_cum") * 2 >= F.col("input_read_bases")).groupBy("run").agg(
        F.max("length").cast("long").alias("input_read_n50")
    )
    return totals.join(n50, "run", "left").select("run", "input_read_count", "input_read_bases", "input_read_n50")


def count_kmers(reads: DataFrame, k: int = 21, key: str = "run") -> DataFrame:
    """Occurrences of every canonical k-mer per run: key, kmer text, count."""
    counts = kmer_counts(reads, [key], "seq", k)
    return counts.select(key, decode(k).alias("kmer"), F.col("count").cast("long"))


def kmer_spectrum(reads: DataFrame, k: int = 21) -> DataFrame:
    """Number of distinct k-mers per multiplicity and run."""
    counts = kmer_counts(reads, ["run"], "seq", k)
    return counts.groupBy("run", F.col("count").alias("multiplicity")).agg(F.count("*").alias("kmers"))


def estimate_genome_size(kept: DataFrame, k: int = 21, min_count: int = 3) -> DataFrame:
    """Distinct canonical k-mers seen at least ``min_count`` times, per run."""
    counts = kmer_counts(kept, ["run"], "seq", k)
    solid = counts.groupBy("run").agg(F.count_if(F.col("count") >= min_count).alias("genome_size"))
    runs = kept.select("run").distinct()
    return runs.join(solid, "run", "left").select("run", F.coalesce("genome_size", F.lit(0)).cast("long").alias("genome_size"))


def approx_genome_size(kept: DataFrame, k: int = 21, min_count: int = 3, sample_bits: int = 1) -> DataFrame:
    """Genome size from a hash-sample of the k-mer space: only k-mers whose mixed hash
    falls in 1 of 2^sample_bits slices are counted (exactly), and the solid count is
    scaled back up. Shuffle and memory shrink by the same factor; a k-mer is in or out
    of the sample in every read, so counts of sampled k-mers stay exact."""
    parts = count_partials(kept, ["run"], "seq", k)
    words = word_columns(k)
    slot = F.pmod(F.xxhash64(*[F.col(w) for w in words]), F.lit(1 << sample_bits))
    sampled = parts.filter(slot == 0).groupBy("run", *words).agg(F.sum("n").alias("count"))
    solid = sampled.groupBy("run").agg(F.count_if(F.col("count") >= min_count).alias("_s"))
    runs = kept.select("run").distinct()
    return runs.join(solid, "run", "left").select(
        "run", (F.coalesce("_s", F.lit(0)) * (1 << sample_bits)).cast("long").alias("genome_size_est")
    )


def subsample_reads(kept: DataFrame, sizes: DataFrame, count: int = 4, min_depth: int = 25, seed: int = 0) -> DataFrame:
    """Split each run's kept reads into ``count`` subsets that overlap as little as
    possible. Reads are ranked by md5 of '{seed}:{read_id}'; subset i holds ranks r with
    (r - floor(i * n / count)) mod n < m, where m follows from the run's depth."""
    stats = kept.groupBy("run").agg(F.count("*").alias("_n"), F.sum("length").cast("long").alias("_bases"))
    stats = stats.join(sizes, "run").filter(F.col("genome_size") > 0)
    depth = F.col("_bases") / F.col("genome_size")
    stats = stats.withColumn("_depth", depth).filter(F.col("_depth") >= min_depth)
    sub_depth = F.lit(min_depth) * F.log2(F.lit(4.0) * F.col("_depth") / min_depth) / 2
    m = F.least(F.round(F.col("_n") * sub_depth / F.col("_depth"), 0).cast("long"), F.col("_n"))
    stats = stats.withColumn("_m", m)
    hashed = kept.select("run", "read_ord", F.md5(F.concat(F.lit(f"{seed}:"), F.col("read_id"))).alias("_h"))
    ranked = rank_in_groups(hashed, ["run"], [F.col("_h").asc(), F.col("read_ord").asc()]).withColumnRenamed("_rank", "rank")
    ranked = ranked.join(stats.select("run", "_n", "_m"), "run")
    subsets = F.array(*[F.lit(i) for i in range(count)])
    out = ranked.select("run", "read_ord", "rank", "_n", "_m", F.explode(subsets).alias("_i"))
    shift = F.floor(F.col("_i") * F.col("_n") / count).cast("long")
    out = out.filter(F.pmod(F.col("rank") - shift, F.col("_n")) < F.col("_m"))
    return out.select("run", F.lpad((F.col("_i") + 1).cast("string"), 2, "0").alias("subset"), "read_ord", "rank")


def _packed_nodes(edges: DataFrame, key: str, k: int) -> DataFrame:
    """Node words of every solid edge word (k + 1 <= 32): src, dst and their reverse
    complements, computed with NumPy bit operations in Arrow batches."""
    mask = np.uint64((1 << (2 * k)) - 1)
    schema = T.StructType(
        edges.schema.fields
        + [T.StructField(c, T.LongType()) for c in ("src_w", "dst_w", "rsrc_w", "rdst_w")]
    )

    def rc_words(x: np.ndarray) -> np.ndarray:
        c = (~x) & mask
        r = np.zeros_like(c)
        for _ in range(k):
            r = (r << np.uint64(2)) | (c & np.uint64(3))
            c = c >> np.uint64(2)
        return r

    def kernel(batches):
        for rb in batches:
            e = rb.column("w0").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            src = e >> np.uint64(2)
            dst = e & mask
            cols = [src, dst, rc_words(src), rc_words(dst)]
            out = rb
            for name, arr in zip(("src_w", "dst_w", "rsrc_w", "rdst_w"), cols):
                out = out.append_column(name, pa.array(arr.view(np.int64)))
            yield out

    return edges.mapInArrow(kernel, schema)


def solid_edges(reads: DataFrame, k: int = 31, min_count: int = 2, key: str = "run") -> DataFrame:
    """The edges of ``debruijn_graph`` with their depth alone: key, edge, depth."""
    counts = kmer_counts(reads, [key], "seq", k + 1).filter(F.col("count") >= min_count)
    return counts.select(key, decode(k + 1).alias("edge"), F.col("count").cast("long").alias("depth"))


def debruijn_graph(reads: DataFrame, k: int = 31, min_count: int = 2, key: str = "run") -> DataFrame:
    """Solid canonical (k+1)-mers as edges between oriented k-mers, with depth and the
    out-degree of the source and in-degree of the destination (both strands counted,
    each directed edge once). For k + 1 <= 32 the degrees are computed on packed node
    words; only the output is spelled out as text."""
    counts = kmer_counts(reads, [key], "seq", k + 1).filter(F.col("count") >= min_count)
    if k + 1 <= 32:
        nodes = _packed_nodes(counts, key, k)
        directed = nodes.select(key, F.col("src_w").alias("a"), F.col("dst_w").alias("b")).unionByName(
            nodes.select(key, F.col("rdst_w").alias("a"), F.col("rsrc_w").alias("b"))
        ).distinct()
        out_deg = directed.groupBy(key, F.col("a").alias("src_w")).agg(F.count("*").cast("int").alias("src_out"))
        in_deg = directed.groupBy(key, F.col("b").alias("dst_w")).agg(F.count("*").cast("int").alias("dst_in"))
        edges = nodes.join(out_deg, [key, "src_w"], "left").join(in_deg, [key, "dst_w"], "left")
        edge = decode(k + 1)
        return edges.select(
            key, edge.alias("edge"), F.col("count").cast("long").alias("depth"),
            F.substring(edge, 1, k).alias("src"), F.substring(edge, 2, k).alias("dst"), "src_out", "dst_in",
        )
    edges = counts.select(key, decode(k + 1).alias("edge"), F.col("count").cast("long").alias("depth"))
    edges = edges.withColumn("src", F.substring("edge", 1, k)).withColumn("dst", F.substring("edge", 2, k))
    rc = lambda c: F.reverse(F.translate(F.col(c), "ACGT", "TGCA"))
    directed = edges.select(key, F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(key, rc("dst").alias("a"), rc("src").alias("b"))
    ).distinct()
    out_deg = directed.groupBy(key, F.col("a").alias("src")).agg(F.count("*").cast("int").alias("src_out"))
    in_deg = directed.groupBy(key, F.col("b").alias("dst")).agg(F.count("*").cast("int").alias("dst_in"))
    return edges.join(out_deg, [key, "src"], "left").join(in_deg, [key, "dst"], "left").select(
        key, "edge", "depth", "src", "dst", "src_out", "dst_in"
    )
