"""Alignment, polishing, seed-index and graph jobs over a folder of cohort tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.functions.columns import path_part
from isoforge.functions.kmers import decode, kmer_windows, word_columns
from isoforge.operators import catalog as cat
from isoforge.operators import polish as pl
from isoforge.operators import reads as rd
from isoforge.operators.align import align_reads as align
from isoforge.session import cut_lineage, run_dir
from isoforge.sources import graph as gfa
from isoforge.sources.publish import publish_text
from isoforge.sources.tables import read_table


def alignments(spark: SparkSession, root: str) -> DataFrame:
    return pl.ingest_alignments(read_table(spark, root, "sam_records"))


def ingest_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Mapped SAM records as alignment rows; unmapped records are counted per file."""
    sam = read_table(spark, root, "sam_records")
    pl.unmapped_counts(sam).write.mode("overwrite").parquet(run_dir(spark, "unmapped"))
    return pl.ingest_alignments(sam)


def draft_contigs(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "draft_assemblies")
    return d.select(
        path_part("path", 1).alias("library_ID"),
        path_part("path", 3).alias("sample"),
        F.regexp_extract("header", r"^>([^ ]*)", 1).alias("contig_id"),
        "rec_no",
        "header",
        F.array_contains(F.split("header", " "), "circular=true").alias("circular"),
        "seq",
    )


def _write_sam(aln: DataFrame, drafts: DataFrame, out: str) -> None:
    """One SAM file per sample and mate: @SQ header lines for the sample's drafts, then records."""
    mates = aln.select("library_ID", "sample", "mate").distinct()
    sq = drafts.join(mates, ["library_ID", "sample"]).select(
        "library_ID", "sample", "mate", F.lit(-1).cast("long").alias("line_no"),
        F.concat(F.lit("@SQ\tSN:"), F.col("contig_id"), F.lit("\tLN:"), F.length("seq").cast("string")).alias("value"),
        F.col("rec_no").cast("long").alias("_o"),
    )
    body = aln.select("library_ID", "sample", "mate", "line_no", pl.sam_line(aln).alias("value"), F.col("line_no").alias("_o"))
    path = F.concat("library_ID", F.lit("/"), "sample", F.lit("_R"), "mate", F.lit("_alignment.sam"))
    publish_text(sq.unionByName(body), out, path, ["line_no", "_o"])


def export_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment rows written back as SAM per sample and mate; returns the record lines."""
    sam = read_table(spark, root, "sam_records").filter((F.col("flag").bitwiseAND(4)) == 0)
    aln = pl.ingest_alignments(read_table(spark, root, "sam_records"))
    _write_sam(aln, draft_contigs(spark, root), run_dir(spark, "sam"))
    paths = sam.select("path", "line_no", "qname", "flag", "rname", "pos")
    keyed = aln.withColumn("_line", pl.sam_line(aln))
    return keyed.join(
        paths.select(path_part("path", 1).alias("library_ID"), path_part("path", 3).alias("sample"),
                     F.regexp_extract("path", r"_R([12])_alignment\.sam\z", 1).cast("int").alias("mate"), "path", "line_no",
                     F.col("qname").alias("read_id"), F.col("rname").alias("contig_id"), (F.col("pos") - 1).cast("long").alias("pos"),
                     F.when(F.col("flag").bitwiseAND(16) != 0, "-").otherwise("+").alias("strand"),
                     (F.col("flag").bitwiseAND(256) != 0).alias("secondary")),
        ["library_ID", "sample", "mate", "line_no", "read_id", "contig_id", "pos", "strand", "secondary"],
    ).select("path", "line_no", F.col("_line").alias("line"))


def insert_size_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: usual pair orientation and insert-size range."""
    return pl.insert_size_bounds(alignments(spark, root))


def kept_alignments(spark: SparkSession, root: str) -> DataFrame:
    # Materialised once: polishing reads the kept placements several times.
    aln = cut_lineage(alignments(spark, root))
    return cut_lineage(pl.filter_alignments(aln, pl.insert_size_bounds(aln)))


def filter_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Placements kept by the pair-orientation and insert-size rule; written as SAM."""
    kept = kept_alignments(spark, root)
    _write_sam(kept, draft_contigs(spark, root), run_dir(spark, "filtered-sam"))
    return kept.select("library_ID", "sample", "mate", "line_no", "read_id", "contig_id", "pos")


def pileup(spark: SparkSession, root: str) -> DataFrame:
    """Allele counts and depth per draft position."""
    return pl.pileup(kept_alignments(spark, root))


def polish_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Confident base changes per draft position; polished FASTA written per sample."""
    drafts = draft_contigs(spark, root)
    changes = pl.polish_changes(pl.pileup(kept_alignments(spark, root)), drafts)
    polished = pl.apply_changes(drafts, changes)
    from isoforge.sources import fasta

    fasta.export_fasta(
        polished.select(F.concat("library_ID", F.lit("/"), "sample", F.lit("_polypolish.fasta")).alias("path"), "rec_no", "header", "seq"), run_dir(spark, "polished")
    )
    return changes


def polish_assemblies(spark: SparkSession, root: str) -> DataFrame:
    """The whole polishing step: filter, pile up, change; returns the polished contigs
    with their number of changes."""
    drafts = draft_contigs(spark, root)
    changes = pl.polish_changes(pl.pileup(kept_alignments(spark, root)), drafts)
    return pl.apply_changes(drafts, changes).select("library_ID", "sample", "contig_id", "rec_no", "changes", F.length("seq").alias("length"), "seq")


def build_seed_index(spark: SparkSession, root: str, k: int = 19, max_hits: int = 500) -> DataFrame:
    """Every 19-base seed of every draft contig, without seeds over-frequent in a sample."""
    d = draft_contigs(spark, root).select("library_ID", "sample", "contig_id", "seq")
    w = kmer_windows(d, ["library_ID", "sample", "contig_id"], "seq", k)
    words = word_columns(k)
    freq = w.groupBy("library_ID", "sample", *words).agg(F.count("*").alias("_hits")).filter(F.col("_hits") <= max_hits)
    # Spark takes the seeds for as small as the contigs, so it must be told not to broadcast them.
    kept = w.join(freq.drop("_hits").hint("merge"), ["library_ID", "sample", *words], "left_semi")
    return kept.select(
        "library_ID", "sample", decode(k).alias("seed"), "contig_id", "pos", F.when(F.col("forward"), "+").otherwise("-").alias("strand")
    )


BUILD_SEED_INDEX_SQL = """
WITH d AS (SELECT split_part(path, '/', 2) AS library_ID, split_part(path, '/', 4) AS sample,
                  regexp_extract(header, '^>([^ ]*)', 1) AS contig_id, seq FROM draft_assemblies),
w AS (SELECT library_ID, sample, contig_id, i AS pos, substr(seq, i + 1, 19) AS x
      FROM d, range(greatest(length(seq) - 18, 0)) t(i)),
c AS (SELECT *, least(x, reverse(translate(x, 'ACGT', 'TGCA'))) AS seed FROM w WHERE strpos(x, 'N') = 0),
f AS (SELECT *, count(*) OVER (PARTITION BY library_ID, sample, seed) AS hits FROM c)
SELECT library_ID, sample, seed, contig_id, pos, CASE WHEN x = seed THEN '+' ELSE '-' END AS strand FROM f WHERE hits <= 500
"""


def ingest_graph(spark: SparkSession, root: str) -> DataFrame:
    """GFA lines as segment, link and path rows per sample."""
    return gfa.ingest_graph(read_table(spark, root, "gfa_lines"))


def export_graph(spark: SparkSession, root: str) -> DataFrame:
    """Graph rows written back as one GFA file per sample; returns the written lines."""
    g = gfa.ingest_graph(read_table(spark, root, "gfa_lines"))
    return gfa.export_graph(g, run_dir(spark, "gfa")).select("library_ID", "sample", "record", "line")


def clean_hybrid_mates(spark: SparkSession, root: str) -> DataFrame:
    """Clean short reads of each hybrid sample, mates apart: library_ID, sample, read_id, mate,
    seq, qual."""
    sheets = cat.build_sample_sheets(cat.project_runinfo(read_table(spark, root, "run_catalogue")), read_table(spark, root, "sheet_rows"))
    runs = (
        sheets.filter((F.col("assembly_type") == "hybrid") & F.col("short_R1_filename").isNotNull())
        .select("library_ID", "sample", F.regexp_replace("short_R1_filename", r"_1\.fastq\.gz\z", "").alias("run"))
        .distinct()
    )
    reads = rd.ingest_short_reads(read_table(spark, root, "short_read_records")).join(runs.select("run").distinct(), "run", "left_semi")
    clean = rd.route_pairs(rd.pair_mates(reads)).filter(F.col("route") == "clean")
    mates = [clean.select("run", F.col(f"read_id{m}").alias("read_id"), F.lit(m).alias("mate"), F.col(f"seq{m}").alias("seq"), F.col(f"qual{m}").alias("qual")) for m in (1, 2)]
    return mates[0].unionByName(mates[1]).join(runs, "run").drop("run")


def align_reads(spark: SparkSession, root: str) -> DataFrame:
    """Clean short reads of each hybrid sample, mates separately, placed on the sample's
    draft contigs: every placement with position, strand, CIGAR and edit count."""
    return align(clean_hybrid_mates(spark, root), draft_contigs(spark, root).select("library_ID", "sample", "contig_id", "circular", "seq"))
