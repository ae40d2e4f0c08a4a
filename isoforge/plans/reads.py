"""Read import, short-read QC and long-read jobs over a folder of cohort tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.operators import longreads as lr
from isoforge.operators import reads as rd
from isoforge.session import cut_lineage, run_dir
from isoforge.sources import fastq
from isoforge.sources.publish import publish_text
from isoforge.sources.tables import read_table


def short_reads(spark: SparkSession, root: str) -> DataFrame:
    return rd.ingest_short_reads(read_table(spark, root, "short_read_records"))


def long_reads(spark: SparkSession, root: str) -> DataFrame:
    return rd.ingest_long_reads(read_table(spark, root, "long_read_records"))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return rd.pair_mates(short_reads(spark, root))


_VALID = """starts_with(name_line, '@') AND starts_with(sep_line, '+') AND regexp_full_match(seq, '[ACGTN]*')
  AND length(qual) = length(seq) AND regexp_full_match(qual, '[!-~]*')"""

_SHORT_READS_CTE = f"""
short_reads AS (
  SELECT regexp_extract(regexp_extract(file, '([^/]*)$', 1), '^(.*)_([12])\\.fastq\\.gz$', 1) AS run,
         CAST(regexp_extract(regexp_extract(file, '([^/]*)$', 1), '^(.*)_([12])\\.fastq\\.gz$', 2) AS INT) AS mate,
         rec_no AS read_ord,
         regexp_replace(regexp_extract(name_line, '^@(\\S*)', 1), '/[12]$', '') AS read_id, seq, qual
  FROM short_read_records WHERE {_VALID})
"""

_PAIRS_CTE = f"""
{_SHORT_READS_CTE},
pairs AS (
  SELECT coalesce(m1.run, m2.run) AS run, coalesce(m1.read_ord, m2.read_ord) AS read_ord,
         m1.read_id AS read_id1, m1.seq AS seq1, m1.qual AS qual1,
         m2.read_id AS read_id2, m2.seq AS seq2, m2.qual AS qual2,
         CASE WHEN m2.seq IS NULL THEN 'orphan1' WHEN m1.seq IS NULL THEN 'orphan2'
              WHEN m1.read_id <> m2.read_id THEN 'name_mismatch' ELSE 'paired' END AS status
  FROM (SELECT * FROM short_reads WHERE mate = 1) m1
  FULL OUTER JOIN (SELECT * FROM short_reads WHERE mate = 2) m2 ON m1.run = m2.run AND m1.read_ord = m2.read_ord)
"""


def ingest_short_reads(spark: SparkSession, root: str) -> DataFrame:
    """Paired FASTQ records to the reads table (stored partitioned by run) and a quarantine."""
    records = read_table(spark, root, "short_read_records")
    out = run_dir(spark, "short-reads")
    fastq.store_reads(rd.ingest_short_reads(records), f"{out}/reads")
    rd.quarantine(records).write.mode("overwrite").parquet(f"{out}/quarantine")
    return fastq.load_reads(spark, f"{out}/reads", with_length=False)


INGEST_SHORT_READS_SQL = f"""
WITH {_SHORT_READS_CTE} SELECT run, mate, read_ord, read_id, seq, qual FROM short_reads
"""


def ingest_long_reads(spark: SparkSession, root: str) -> DataFrame:
    """Long-read FASTQ records to the reads table (stored partitioned by run) and a quarantine."""
    records = read_table(spark, root, "long_read_records")
    out = run_dir(spark, "long-reads")
    fastq.store_reads(rd.ingest_long_reads(records), f"{out}/reads")
    rd.quarantine(records).write.mode("overwrite").parquet(f"{out}/quarantine")
    return fastq.load_reads(spark, f"{out}/reads", with_length=True)


_LONG_READS_CTE = f"""
long_reads AS (
  SELECT regexp_extract(regexp_extract(file, '([^/]*)$', 1), '^(.*)\\.fastq\\.gz$', 1) AS run, 0 AS mate,
         rec_no AS read_ord, regexp_extract(name_line, '^@(\\S*)', 1) AS read_id,
         CAST(length(seq) AS INT) AS length, seq, qual
  FROM long_read_records WHERE {_VALID})
"""

INGEST_LONG_READS_SQL = f"""
WITH {_LONG_READS_CTE} SELECT run, mate, read_ord, read_id, length, seq, qual FROM long_reads
"""


def pair_mates(spark: SparkSession, root: str) -> DataFrame:
    """R1 and R2 matched by position per run, orphans and differing names flagged."""
    return pairs(spark, root)


PAIR_MATES_SQL = f"""
WITH {_PAIRS_CTE}
SELECT run, read_ord, read_id1, seq1, qual1, read_id2, seq2, qual2, status FROM pairs
"""


def trim_poly_g(spark: SparkSession, root: str) -> DataFrame:
    """Trailing poly-G runs of ten or more removed from every valid short read."""
    return rd.trim_poly_g(short_reads(spark, root)).select("run", "mate", "read_ord", "seq", "qual", "g_trimmed")


TRIM_POLY_G_SQL = f"""
WITH {_SHORT_READS_CTE},
g AS (SELECT *, length(regexp_extract(seq, '(G*)$', 1)) AS gl FROM short_reads)
SELECT run, mate, read_ord,
       CASE WHEN gl >= 10 THEN left(seq, length(seq) - gl) ELSE seq END AS seq,
       CASE WHEN gl >= 10 THEN left(qual, length(qual) - gl) ELSE qual END AS qual,
       CAST(CASE WHEN gl >= 10 THEN gl ELSE 0 END AS INT) AS g_trimmed
FROM g
"""


def filter_short_reads(spark: SparkSession, root: str) -> DataFrame:
    """Pass or failure verdict of every valid short read."""
    return rd.filter_short_reads(short_reads(spark, root))


FILTER_SHORT_READS_SQL = f"""
WITH {_SHORT_READS_CTE},
v AS (SELECT run, mate, read_ord, CAST(length(seq) AS INT) AS length,
             CAST(length(regexp_replace(qual, '[^!-/]', '', 'g')) AS INT) AS low_q_bases,
             CAST(length(seq) - length(replace(seq, 'N', '')) AS INT) AS n_bases
      FROM short_reads)
SELECT *, CASE WHEN low_q_bases * 100 > length * 40 THEN 'low_quality' WHEN n_bases > 5 THEN 'too_many_n'
               WHEN length < 15 THEN 'too_short' ELSE 'pass' END AS verdict
FROM v
"""


def trim_adapters(spark: SparkSession, root: str) -> DataFrame:
    """Insert size of each pair from its mates' overlap; mates cut to a short insert."""
    paired = pairs(spark, root).filter(F.col("status") == "paired").select("run", "read_ord", "seq1", "qual1", "seq2", "qual2")
    return rd.trim_adapters(paired).select("run", "read_ord", "insert_size", "seq1", "qual1", "seq2", "qual2")


def route_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each pair routed to clean, unpaired or dropped after trimming and verdicts; clean and
    unpaired reads are written as gzipped FASTQ."""
    routed = cut_lineage(rd.route_pairs(pairs(spark, root)))
    fastq.export_routed(routed, run_dir(spark, "routed"))
    return routed.select("run", "read_ord", "route", "seq1", "qual1", "seq2", "qual2")


def qc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, read statistics before and after quality control."""
    reads = short_reads(spark, root)
    return rd.qc_summary(reads, rd.route_pairs(rd.pair_mates(reads)))


def per_cycle_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean quality and base shares per read position, run and mate."""
    return rd.per_cycle_profile(short_reads(spark, root))


PER_CYCLE_PROFILE_SQL = f"""
WITH {_SHORT_READS_CTE},
b AS (SELECT run, mate, i AS cycle, substr(seq, i + 1, 1) AS base, ascii(substr(qual, i + 1, 1)) - 33 AS q
      FROM short_reads, range(length(seq)) t(i))
SELECT run, mate, CAST(cycle AS INT) AS cycle, count(*) AS n, avg(q) AS mean_quality,
       avg(CAST(base = 'A' AS DOUBLE)) AS a_rate, avg(CAST(base = 'C' AS DOUBLE)) AS c_rate,
       avg(CAST(base = 'G' AS DOUBLE)) AS g_rate, avg(CAST(base = 'T' AS DOUBLE)) AS t_rate,
       avg(CAST(base = 'N' AS DOUBLE)) AS n_rate
FROM b GROUP BY ALL
"""


def duplication_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the share of duplicate read pairs."""
    return rd.duplication_rate(pairs(spark, root))


DUPLICATION_RATE_SQL = f"""
WITH {_PAIRS_CTE}
SELECT run, count(*) AS pairs, count(DISTINCT (seq1, seq2)) AS distinct_pairs,
       1 - count(DISTINCT (seq1, seq2)) / count(*) AS dup_rate
FROM pairs WHERE status = 'paired' GROUP BY run
"""


def approx_duplication_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the duplicate share estimated from a distinct-count sketch."""
    return rd.approx_duplication_rate(pairs(spark, root))


def insert_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per insert size and run, with the peak marked."""
    return rd.insert_size_histogram(trim_adapters(spark, root))


def cohort_qc_overview(spark: SparkSession, root: str) -> DataFrame:
    """One triage row per short-read run: reads kept, Q30, clean share, orphans,
    duplication and the insert-size peak."""
    reads = short_reads(spark, root)
    p = rd.pair_mates(reads)
    routed = rd.route_pairs(p)
    summary = rd.qc_summary(reads, routed)
    before = summary.filter(F.col("stage") == "before").select("run", F.col("reads").alias("reads_before"))
    after = summary.filter(F.col("stage") == "after").select("run", F.col("reads").alias("reads_after"), F.col("q30_rate").alias("q30_after"))
    pair_counts = p.groupBy("run").agg(
        F.count_if(F.col("status") == "paired").alias("_paired"),
        F.count_if(F.col("status").isin("orphan1", "orphan2")).alias("orphans"),
    )
    clean = routed.groupBy("run").agg(F.count_if(F.col("route") == "clean").alias("_clean"))
    dup = rd.duplication_rate(p).select("run", "dup_rate")
    paired = p.filter(F.col("status") == "paired").select("run", "read_ord", "seq1", "qual1", "seq2", "qual2")
    peak = rd.insert_size_histogram(rd.trim_adapters(paired)).filter("is_peak").select("run", F.col("insert_size").alias("peak_insert"))
    out = (
        before.join(after, "run", "left")
        .join(pair_counts, "run", "left")
        .join(clean, "run", "left")
        .join(dup, "run", "left")
        .join(peak, "run", "left")
    )
    return out.select(
        "run",
        "reads_before",
        "reads_after",
        "q30_after",
        F.when(F.col("_paired") > 0, F.coalesce("_clean", F.lit(0)) / F.col("_paired")).alias("clean_share"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
        "dup_rate",
        F.col("peak_insert").cast("int"),
    )


def export_reads(spark: SparkSession, root: str) -> DataFrame:
    """Valid short reads written back as gzipped FASTQ per run and mate, read back."""
    out = run_dir(spark, "fastq")
    fastq.export_fastq(short_reads(spark, root), out)
    return fastq.read_fastq_records(spark, out)


def short_read_qc(spark: SparkSession, root: str) -> DataFrame:
    """The whole short-read QC step: pair, trim, filter, route; clean and unpaired
    reads written as gzipped FASTQ; returns the per-run QC summary."""
    reads = short_reads(spark, root)
    routed = cut_lineage(rd.route_pairs(rd.pair_mates(reads)))
    fastq.export_routed(routed, run_dir(spark, "short-qc"))
    return rd.qc_summary(reads, routed)


# ---------------------------------------------------------------- long reads


def score_long_reads(spark: SparkSession, root: str) -> DataFrame:
    """Length, mean accuracy, worst window and score of every non-empty long read."""
    return lr.score_long_reads(long_reads(spark, root)).select(
        "run", "read_ord", "length", "mean_accuracy", "worst_window", "score"
    )


def long_read_qc(spark: SparkSession, root: str) -> DataFrame:
    """Long reads kept by the length filter and the best-bases rule; kept reads are
    written as gzipped FASTQ per run."""
    reads = long_reads(spark, root)
    kept = lr.long_read_qc(reads)
    out = run_dir(spark, "long-qc")
    fastq.export_fastq(reads.join(kept.select("run", "read_ord"), ["run", "read_ord"], "left_semi"), out)
    return kept.select("run", F.col("read_ord").alias("rec_no"), "read_id", "length", "score")


def kept_reads(spark: SparkSession, root: str) -> DataFrame:
    return lr.kept_long_reads(long_reads(spark, root))


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, bases and N50 of each run's kept long reads."""
    return lr.read_stats(kept_reads(spark, root))


def count_kmers(spark: SparkSession, root: str) -> DataFrame:
    """Canonical 21-mer counts per long-read run."""
    return lr.count_kmers(long_reads(spark, root), 21)


COUNT_KMERS_SQL = f"""
WITH {_LONG_READS_CTE},
w AS (SELECT run, substr(seq, i + 1, 21) AS x FROM long_reads, range(greatest(length(seq) - 20, 0)) t(i)),
c AS (SELECT run, least(x, reverse(translate(x, 'ACGT', 'TGCA'))) AS kmer FROM w WHERE strpos(x, 'N') = 0)
SELECT run, kmer, count(*) AS count FROM c GROUP BY ALL
"""


def kmer_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Distinct 21-mers per multiplicity and long-read run."""
    return lr.kmer_spectrum(long_reads(spark, root), 21)


KMER_SPECTRUM_SQL = f"""
WITH k AS ({COUNT_KMERS_SQL})
SELECT run, count AS multiplicity, count(*) AS kmers FROM k GROUP BY ALL
"""


def estimate_genome_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct solid 21-mers of each run's kept long reads."""
    return lr.estimate_genome_size(kept_reads(spark, root))


def approx_genome_size(spark: SparkSession, root: str) -> DataFrame:
    """Genome size per run from a hash sample of the 21-mer space."""
    return lr.approx_genome_size(kept_reads(spark, root))


def subsample_reads(spark: SparkSession, root: str) -> DataFrame:
    """Four read subsets per run for the assembly ensemble."""
    kept = kept_reads(spark, root)
    sizes = lr.estimate_genome_size(kept)
    return lr.subsample_reads(kept, sizes)


def debruijn_graph(spark: SparkSession, root: str) -> DataFrame:
    """Each short-read run's de Bruijn graph at k = 31: solid 32-mer edges with degrees."""
    reads = short_reads(spark, root)
    return lr.debruijn_graph(reads, 31, 2)


DEBRUIJN_GRAPH_SQL = f"""
WITH {_SHORT_READS_CTE},
w AS (SELECT run, substr(seq, i + 1, 32) AS x FROM short_reads, range(greatest(length(seq) - 31, 0)) t(i)),
c AS (SELECT run, least(x, reverse(translate(x, 'ACGT', 'TGCA'))) AS edge FROM w WHERE strpos(x, 'N') = 0),
e AS (SELECT run, edge, count(*) AS depth, left(edge, 31) AS src, right(edge, 31) AS dst FROM c GROUP BY ALL HAVING count(*) >= 2),
d AS (SELECT DISTINCT run, src AS a, dst AS b FROM e
      UNION SELECT DISTINCT run, reverse(translate(dst, 'ACGT', 'TGCA')), reverse(translate(src, 'ACGT', 'TGCA')) FROM e),
o AS (SELECT run, a, CAST(count(*) AS INT) AS src_out FROM d GROUP BY ALL),
i AS (SELECT run, b, CAST(count(*) AS INT) AS dst_in FROM d GROUP BY ALL)
SELECT e.run, e.edge, e.depth, e.src, e.dst, o.src_out, i.dst_in
FROM e LEFT JOIN o ON e.run = o.run AND e.src = o.a LEFT JOIN i ON e.run = i.run AND e.dst = i.b
"""


def export_qc_report(spark: SparkSession, root: str) -> DataFrame:
    """One JSON quality report per run: read statistics before and after QC, per-cycle
    profiles of both stages, duplication rate and insert-size histogram. Each list is
    bounded by read length or distinct insert sizes, not by read count."""
    reads = short_reads(spark, root)
    p = rd.pair_mates(reads)
    routed = rd.route_pairs(p)
    summary = rd.qc_summary(reads, routed)
    clean = routed.filter(F.col("route") == "clean")
    after_reads = clean.select("run", F.lit(1).alias("mate"), "read_ord", F.col("seq1").alias("seq"), F.col("qual1").alias("qual")).unionByName(
        clean.select("run", F.lit(2).alias("mate"), "read_ord", F.col("seq2").alias("seq"), F.col("qual2").alias("qual"))
    )
    prof = rd.per_cycle_profile(reads).withColumn("stage", F.lit("before")).unionByName(
        rd.per_cycle_profile(after_reads).withColumn("stage", F.lit("after"))
    )
    dup = rd.duplication_rate(p)
    paired = p.filter(F.col("status") == "paired").select("run", "read_ord", "seq1", "qual1", "seq2", "qual2")
    hist = rd.insert_size_histogram(rd.trim_adapters(paired))
    s = summary.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("stage", "reads", "bases", "mean_length", "q20_rate", "q30_rate", "gc_rate"))).alias("summary"))
    pr = prof.groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("stage", "mate", "cycle", "n", "mean_quality", "a_rate", "c_rate", "g_rate", "t_rate", "n_rate"))).alias("per_cycle")
    )
    h = hist.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("insert_size", "pairs", "is_peak"))).alias("insert_sizes"))
    report = s.join(pr, "run", "left").join(dup.select("run", "pairs", "distinct_pairs", "dup_rate"), "run", "left").join(h, "run", "left")
    report = cut_lineage(report)
    publish_text(report, run_dir(spark, "qc-reports"), F.concat("run", F.lit("_qc_report.json")), ["run"], F.to_json(F.struct("*")))
    return report


def compact_unitigs(spark: SparkSession, root: str, k: int = 31) -> DataFrame:
    """Unitigs of each short-read run's de Bruijn graph (k = 31, solid edges seen twice)."""
    from isoforge.operators.unitigs import compact_unitigs as compact

    return compact(lr.solid_edges(short_reads(spark, root), k), k)


def select_best_k(spark: SparkSession, root: str, ks=(21, 33, 45, 57, 69, 81)) -> DataFrame:
    """Per run, the k whose unitig graph has the lowest contigs * (dead_ends + 2); ties
    to the larger k. Dead ends are unitig ends whose end k-mer has no edge outward."""
    from isoforge.operators.unitigs import unitig_ends, unitig_table

    reads = cut_lineage(short_reads(spark, root).select("run", "seq"))
    per_k = []
    for k in ks:
        units = cut_lineage(unitig_table(lr.solid_edges(reads, k), k))
        ends = unitig_ends(units, k).groupBy("run").agg((F.count_if("start_dead") + F.count_if("end_dead")).alias("dead_ends"))
        contigs = units.groupBy("run").agg(F.count("*").alias("contigs"))
        per_k.append(
            contigs.join(ends, "run", "left").select(
                "run", F.lit(k).alias("k"), "contigs", F.coalesce("dead_ends", F.lit(0)).cast("long").alias("dead_ends")
            )
        )
    allk = per_k[0]
    for p in per_k[1:]:
        allk = allk.unionByName(p)
    allk = allk.withColumn("score", (F.col("contigs") * (F.col("dead_ends") + 2)).cast("long"))
    best = allk.groupBy("run").agg(F.min(F.struct("score", (-F.col("k")).alias("nk"), "k", "contigs", "dead_ends")).alias("_b"))
    return best.select("run", F.col("_b.k").cast("int").alias("k"), F.col("_b.contigs").cast("long").alias("contigs"), F.col("_b.dead_ends").alias("dead_ends"), F.col("_b.score").alias("score"))
