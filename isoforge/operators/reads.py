"""Read import and short-read quality control.

Records arrive as rows of (file, rec_no, name_line, seq, sep_line, qual). Pairing is a
full outer join on (run, read_ord); read order is unique per run and mate, so the join
keys carry no skew even when one run holds a large share of the reads. Per-read work
uses built-in string functions; the pair overlap search and per-cycle profiles run as
NumPy kernels over Arrow batches, aggregating inside the batch before any shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isoforge.functions.columns import (
    fastq_invalid_reason,
    file_name,
    phred_at_least,
    phred_below,
    read_id_from_name,
    valid_fastq,
)
from isoforge.functions.kmers import string_buffers
from isoforge.session import spread

SHORT_FILE_RE = r"^(.*)_([12])\.fastq\.gz\z"
LONG_FILE_RE = r"^(.*)\.fastq\.gz\z"


def _valid(records: DataFrame) -> DataFrame:
    return records.filter(valid_fastq("name_line", "seq", "sep_line", "qual"))


def quarantine(records: DataFrame) -> DataFrame:
    """Malformed records with file, position and the first rule they break."""
    reason = fastq_invalid_reason("name_line", "seq", "sep_line", "qual")
    return records.select("file", "rec_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def ingest_short_reads(records: DataFrame) -> DataFrame:
    """Valid paired FASTQ records as reads: run and mate from the file name, read order
    from the record position, read id without a final '/1' or '/2'."""
    name = file_name("file")
    return _valid(records).select(
        F.regexp_extract(name, SHORT_FILE_RE, 1).alias("run"),
        F.regexp_extract(name, SHORT_FILE_RE, 2).cast("int").alias("mate"),
        F.col("rec_no").cast("long").alias("read_ord"),
        read_id_from_name("name_line", strip_mate=True).alias("read_id"),
        "seq",
        "qual",
    )


def ingest_long_reads(records: DataFrame) -> DataFrame:
    """Valid long-read FASTQ records as reads (mate 0), with their length."""
    name = file_name("file")
    return _valid(records).select(
        F.regexp_extract(name, LONG_FILE_RE, 1).alias("run"),
        F.lit(0).alias("mate"),
        F.col("rec_no").cast("long").alias("read_ord"),
        read_id_from_name("name_line", strip_mate=False).alias("read_id"),
        F.length("seq").alias("length"),
        "seq",
        "qual",
    )


def pair_mates(reads: DataFrame) -> DataFrame:
    """R1 and R2 at the same position of a run, with orphans and differing names flagged."""
    m1 = reads.filter(F.col("mate") == 1).select(
        "run", "read_ord", F.col("read_id").alias("read_id1"), F.col("seq").alias("seq1"), F.col("qual").alias("qual1")
    )
    m2 = reads.filter(F.col("mate") == 2).select(
        "run", "read_ord", F.col("read_id").alias("read_id2"), F.col("seq").alias("seq2"), F.col("qual").alias("qual2")
    )
    pairs = m1.join(m2, ["run", "read_ord"], "full_outer")
    status = (
        F.when(F.col("seq2").isNull(), F.lit("orphan1"))
        .when(F.col("seq1").isNull(), F.lit("orphan2"))
        .when(F.col("read_id1") != F.col("read_id2"), F.lit("name_mismatch"))
        .otherwise(F.lit("paired"))
    )
    return pairs.select("run", "read_ord", "read_id1", "seq1", "qual1", "read_id2", "seq2", "qual2", status.alias("status"))


def trim_poly_g(reads: DataFrame, seq="seq", qual="qual", min_run: int = 10, out="g_trimmed") -> DataFrame:
    """Cut a trailing run of at least ``min_run`` 'G' from the sequence and as many
    characters from the quality; ``out`` records how many were removed."""
    g = F.length(F.regexp_extract(F.col(seq), r"(G*)\z", 1))
    cut = F.when(g >= min_run, g).otherwise(F.lit(0))
    keep = F.length(seq) - F.col(out)
    return (
        reads.withColumn(out, cut.cast("int"))
        .withColumn(seq, F.expr(f"substring({seq}, 1, length({seq}) - {out})"))
        .withColumn(qual, F.expr(f"substring({qual}, 1, length({qual}) - {out})"))
    )


def read_verdict(seq, qual, q: int = 15, max_low_pct: int = 40, max_n: int = 5, min_len: int = 15) -> F.Column:
    """First failure wins: too many low-quality bases, too many N, too short; else pass."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    length = F.length(seq)
    low = phred_below(qual, q)
    n = F.regexp_count(seq, F.lit("N"))
    return (
        F.when(low * 100 > length * max_low_pct, F.lit("low_quality"))
        .when(n > max_n, F.lit("too_many_n"))
        .when(length < min_len, F.lit("too_short"))
        .otherwise(F.lit("pass"))
    )


def filter_short_reads(reads: DataFrame) -> DataFrame:
    """A pass or failure verdict per read by base quality, N count and length."""
    return reads.select(
        "run",
        "mate",
        "read_ord",
        F.length("seq").alias("length"),
        phred_below("qual", 15).alias("low_q_bases"),
        F.regexp_count(F.col("seq"), F.lit("N")).cast("int").alias("n_bases"),
        read_verdict("seq", "qual").alias("verdict"),
    )


# ---------------------------------------------------------------- adapter trimming

def _planes(texts: pa.Array, words: int, turned: bool) -> tuple[np.ndarray, np.ndarray]:
    """Reads as bits, 64 bases to a word: two planes tell A, C, G and T apart, one marks other
    letters and one the read itself. ``turned`` gives reverse complements. Shape: plane, word,
    read."""
    data, offsets = string_buffers(texts)
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(offsets[0], offsets[-1]) - offsets[row]
    letters = data[offsets[0] : offsets[-1]]
    bits = np.zeros((4, len(lengths), 64 * words), bool)
    # A, C, G and T differ in bits 2 and 3 of their letters; complements differ in bit 3 alone.
    place = lengths[row] - 1 - place if turned else place
    bits[0, row, place] = letters & 2
    bits[1, row, place] = (letters & 4) ^ (4 * turned)
    bits[2, row, place] = ~np.isin(letters, np.frombuffer(b"ACGT", np.uint8))
    bits[3, row, place] = True
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64).transpose(0, 2, 1), lengths


def _shifted(planes: np.ndarray, places: int) -> np.ndarray:
    """Every read moved to the right by ``places`` bases, or to the left if negative."""
    whole, part = divmod(abs(places), 64)
    out = np.zeros_like(planes)
    words = planes.shape[1]
    near, far = np.uint64(part), np.uint64(64 - part)
    if places >= 0:
        out[:, whole:] = planes[:, : words - whole] << near
        if part:
            out[:, whole + 1 :] |= planes[:, : max(words - whole - 1, 0)] >> far
    else:
        out[:, : words - whole] = planes[:, whole:] >> near
        if part:
            out[:, : max(words - whole - 1, 0)] |= planes[:, whole + 1 :] << far
    return out


def _overlaps(seq1: pa.Array, seq2: pa.Array, words: int, min_overlap: int, max_diff: int, max_diff_pct: int) -> np.ndarray:
    one, l1 = _planes(seq1, words, turned=False)
    two, l2 = _planes(seq2, words, turned=True)
    best, insert = np.full(len(l1), -1), np.full(len(l1), -1)
    for shift in range(min_overlap - int(l2.max()), int(l1.max()) - min_overlap + 1):
        size = np.minimum(l1, shift + l2) - max(0, shift)
        other = _shifted(two, shift)
        unlike = ((one[0] ^ other[0]) | (one[1] ^ other[1]) | one[2] | other[2]) & one[3] & other[3]
        diff = np.bitwise_count(unlike).sum(axis=0, dtype=np.int64)
        better = (size >= min_overlap) & (diff <= max_diff) & (diff * 100 <= size * max_diff_pct) & (size > best)
        best, insert = np.where(better, size, best), np.where(better, shift + l2, insert)
    return insert


def best_overlaps(seq1: pa.Array, seq2: pa.Array, min_overlap: int, max_diff: int, max_diff_pct: int) -> np.ndarray:
    """Insert size per pair from the longest acceptable overlap of R1 and reverse-
    complemented R2 (ties to the smaller insert); -1 where none is acceptable.

    Bases are compared 64 at a time, and pairs of about one length together, so that a long
    pair doesn't slow down the others of its batch."""
    longest = np.maximum(*(pc.fill_null(pc.utf8_length(s), 0).to_numpy(zero_copy_only=False) for s in (seq1, seq2)))
    words, found = (longest + 63) // 64, np.full(len(longest), -1)
    for n in np.unique(words[longest >= min_overlap]):
        rows = np.nonzero((words == n) & (longest >= min_overlap))[0]
        found[rows] = _overlaps(seq1.take(pa.array(rows)), seq2.take(pa.array(rows)), int(n), min_overlap, max_diff, max_diff_pct)
    return found


def trim_adapters(pairs: DataFrame, min_overlap: int = 30, max_diff: int = 5, max_diff_pct: int = 20) -> DataFrame:
    """Insert size of each pair from its mates' overlap; both mates cut to the insert
    when it is shorter than the read. Adds ``insert_size`` (null without an overlap)."""
    fields = pairs.schema

    def kernel(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            ins = best_overlaps(rb.column("seq1"), rb.column("seq2"), min_overlap, max_diff, max_diff_pct)
            mask = ins < 0
            yield rb.append_column("insert_size", pa.array(np.where(mask, 0, ins).astype(np.int32), mask=mask))

    schema = T.StructType(fields.fields + [T.StructField("insert_size", T.IntegerType(), True)])
    out = spread(pairs).mapInArrow(kernel, schema)
    ins = F.col("insert_size")
    cut1 = ins.isNotNull() & (ins < F.length("seq1"))
    cut2 = ins.isNotNull() & (ins < F.length("seq2"))
    return (
        out.withColumn("seq1", F.when(cut1, F.expr("substring(seq1, 1, insert_size)")).otherwise(F.col("seq1")))
        .withColumn("qual1", F.when(cut1, F.expr("substring(qual1, 1, insert_size)")).otherwise(F.col("qual1")))
        .withColumn("seq2", F.when(cut2, F.expr("substring(seq2, 1, insert_size)")).otherwise(F.col("seq2")))
        .withColumn("qual2", F.when(cut2, F.expr("substring(qual2, 1, insert_size)")).otherwise(F.col("qual2")))
    )


def route_pairs(pairs: DataFrame) -> DataFrame:
    """Paired reads through poly-G trimming, adapter trimming and verdicts, then routed:
    clean (both pass), unpaired1 or unpaired2 (one passes) or dropped."""
    paired = pairs.filter(F.col("status") == "paired").select("run", "read_ord", "read_id1", "read_id2", "seq1", "qual1", "seq2", "qual2")
    paired = trim_poly_g(paired, "seq1", "qual1", out="_g1")
    paired = trim_poly_g(paired, "seq2", "qual2", out="_g2")
    trimmed = trim_adapters(paired.drop("_g1", "_g2"))
    v1 = read_verdict(F.col("seq1"), F.col("qual1")) == "pass"
    v2 = read_verdict(F.col("seq2"), F.col("qual2")) == "pass"
    route = (
        F.when(v1 & v2, F.lit("clean")).when(v1, F.lit("unpaired1")).when(v2, F.lit("unpaired2")).otherwise(F.lit("dropped"))
    )
    return trimmed.select("run", "read_ord", route.alias("route"), "seq1", "qual1", "seq2", "qual2", "insert_size", "read_id1", "read_id2")


def _stage_stats(reads: DataFrame, stage: str) -> DataFrame:
    return reads.groupBy("run").agg(
        F.count("*").alias("reads"),
        F.sum(F.length("seq")).cast("long").alias("bases"),
        F.sum(phred_at_least("qual", 20)).cast("long").alias("_q20"),
        F.sum(phred_at_least("qual", 30)).cast("long").alias("_q30"),
        F.sum(F.regexp_count(F.col("seq"), F.lit("[GC]"))).cast("long").alias("_gc"),
    ).withColumn("stage", F.lit(stage))


def qc_summary(reads: DataFrame, routed: DataFrame) -> DataFrame:
    """Per run, reads before QC (all valid records) and after (both mates of clean
    pairs, trimmed): counts, bases, mean length, Q20, Q30 and GC rates."""
    before = _stage_stats(reads, "before")
    clean = routed.filter(F.col("route") == "clean")
    mates = clean.select("run", F.col("seq1").alias("seq"), F.col("qual1").alias("qual")).unionByName(
        clean.select("run", F.col("seq2").alias("seq"), F.col("qual2").alias("qual"))
    )
    after = _stage_stats(mates, "after")
    runs = before.select("run")
    after = runs.join(after, "run", "left").select(
        "run",
        F.coalesce("reads", F.lit(0)).cast("long").alias("reads"),
        F.coalesce("bases", F.lit(0)).cast("long").alias("bases"),
        "_q20",
        "_q30",
        "_gc",
        F.lit("after").alias("stage"),
    )
    both = before.unionByName(after)
    b = F.col("bases")
    return both.select(
        "run",
        "stage",
        "reads",
        "bases",
        F.try_divide(b.cast("double"), F.col("reads")).alias("mean_length"),
        F.when(b > 0, F.col("_q20") / b).alias("q20_rate"),
        F.when(b > 0, F.col("_q30") / b).alias("q30_rate"),
        F.when(b > 0, F.col("_gc") / b).alias("gc_rate"),
    )


def per_cycle_profile(reads: DataFrame) -> DataFrame:
    """Mean quality and base shares at each read position, per run and mate.

    A NumPy kernel sums each batch's reads position by position per (run, mate), so
    one row per batch, run, mate and cycle reaches the shuffle instead of one per base.
    """
    schema = T.StructType(
        [
            T.StructField("run", T.StringType()),
            T.StructField("mate", T.IntegerType()),
            T.StructField("cycle", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("qsum", T.LongType()),
            T.StructField("a", T.LongType()),
            T.StructField("c", T.LongType()),
            T.StructField("g", T.LongType()),
            T.StructField("t", T.LongType()),
            T.StructField("nn", T.LongType()),
        ]
    )

    def kernel(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            runs = rb.column("run").to_numpy(zero_copy_only=False)
            mates = rb.column("mate").to_numpy(zero_copy_only=False)
            sdata, soff = string_buffers(rb.column("seq"))
            qdata, qoff = string_buffers(rb.column("qual"))
            lengths = np.diff(soff)
            width = int(lengths.max()) if len(lengths) else 0
            if width == 0:
                continue
            keys = np.array([f"{r}\x00{m}" for r, m in zip(runs, mates)])
            uniq, gid = np.unique(keys, return_inverse=True)
            cols = np.arange(width)[None, :]
            inside = cols < lengths[:, None]
            sidx = np.minimum(soff[:-1, None] + cols, max(len(sdata) - 1, 0))
            bases = np.where(inside, sdata[sidx], 0)
            quals = np.where(inside, qdata[np.minimum(qoff[:-1, None] + cols, max(len(qdata) - 1, 0))].astype(np.int64) - 33, 0)
            out = {f.name: [] for f in schema.fields}
            for g, key in enumerate(uniq):
                rows = gid == g
                ins = inside[rows]
                n = ins.sum(axis=0)
                keep = n > 0
                bs = bases[rows]
                run, mate = key.split("\x00")
                cyc = np.nonzero(keep)[0]
                out["run"] += [run] * len(cyc)
                out["mate"] += [int(mate)] * len(cyc)
                out["cycle"] += cyc.tolist()
                out["n"] += n[keep].tolist()
                out["qsum"] += quals[rows].sum(axis=0)[keep].tolist()
                for name, ch in (("a", b"A"), ("c", b"C"), ("g", b"G"), ("t", b"T"), ("nn", b"N")):
                    out[name] += (bs == ch[0]).sum(axis=0)[keep].tolist()
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [pa.field("run", pa.string()), pa.field("mate", pa.int32()), pa.field("cycle", pa.int32())]
                    + [pa.field(f, pa.int64()) for f in ("n", "qsum", "a", "c", "g", "t", "nn")]
                ),
            )

    parts = spread(reads.select("run", "mate", "seq", "qual")).mapInArrow(kernel, schema)
    s = parts.groupBy("run", "mate", "cycle").agg(*[F.sum(c).alias(c) for c in ("n", "qsum", "a", "c", "g", "t", "nn")])
    n = F.col("n")
    return s.select(
        "run",
        "mate",
        "cycle",
        n.alias("n"),
        (F.col("qsum") / n).alias("mean_quality"),
        (F.col("a") / n).alias("a_rate"),
        (F.col("c") / n).alias("c_rate"),
        (F.col("g") / n).alias("g_rate"),
        (F.col("t") / n).alias("t_rate"),
        (F.col("nn") / n).alias("n_rate"),
    )


def duplication_rate(pairs: DataFrame) -> DataFrame:
    """Per run, the share of paired reads whose (seq1, seq2) repeats an earlier pair."""
    paired = pairs.filter(F.col("status") == "paired")
    distinct = paired.groupBy("run", "seq1", "seq2").agg(F.count("*").alias("_c"))
    per_run = distinct.groupBy("run").agg(F.sum("_c").cast("long").alias("pairs"), F.count("*").alias("distinct_pairs"))
    return per_run.withColumn("dup_rate", 1 - F.col("distinct_pairs") / F.col("pairs"))


def approx_duplication_rate(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Duplicate-pair share from a HyperLogLog++ distinct count (relative error ~rsd):
    one small sketch per run and task instead of shuffling every distinct pair."""
    paired = pairs.filter(F.col("status") == "paired")
    per_run = paired.groupBy("run").agg(
        F.count("*").alias("pairs"),
        F.approx_count_distinct(F.concat("seq1", F.lit("\t"), "seq2"), rsd).cast("long").alias("distinct_est"),
    )
    rate = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("distinct_est") / F.col("pairs")))
    return per_run.withColumn("dup_rate_est", rate)


def insert_size_histogram(trimmed: DataFrame) -> DataFrame:
    """Pairs per insert size and run, with the most common known size marked."""
    hist = trimmed.groupBy("run", "insert_size").agg(F.count("*").alias("pairs"))
    peak = (
        hist.filter(F.col("insert_size").isNotNull())
        .groupBy("run")
        .agg(F.min(F.struct((-F.col("pairs")).alias("np"), F.col("insert_size").alias("s"))).alias("_p"))
        .select("run", F.col("_p.s").alias("_peak"))
    )
    return hist.join(peak, "run", "left").select(
        "run", "insert_size", "pairs", F.coalesce(F.col("insert_size") == F.col("_peak"), F.lit(False)).alias("is_peak")
    )

