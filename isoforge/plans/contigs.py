"""Candidate-contig and consensus jobs over a folder of cohort tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isoforge.functions.columns import LONG_SUFFIX, path_part
from isoforge.functions.kmers import kmer_counts, kmer_windows, word_columns
from isoforge.operators import catalog as cat
from isoforge.operators import contigs as ct
from isoforge.operators import longreads as lr
from isoforge.operators import reads as rd
from isoforge.session import cut_lineage, run_dir
from isoforge.sources import fasta
from isoforge.sources.publish import publish_text
from isoforge.sources.tables import read_table

KEY = ct.CONTIG_KEY


def candidates(spark: SparkSession, root: str) -> DataFrame:
    return ct.ingest_contigs(read_table(spark, root, "candidate_contigs"))


def ingest_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate FASTA records with sample, assembler, subset and header attributes."""
    return candidates(spark, root).select(
        "library_ID", "sample", "assembler", "subset", "rec_no", "contig_id", "header", "attrs", "depth", "circular", "length", "seq"
    )


def weight_circular_plasmids(spark: SparkSession, root: str) -> DataFrame:
    """Circular plasmid-assembler contigs tagged with extra clustering weight."""
    return ct.weight_circular_plasmids(candidates(spark, root)).select(*KEY, "header", "cluster_weight")


def weight_trusted_assemblers(spark: SparkSession, root: str) -> DataFrame:
    """Contigs of the two trusted assemblers tagged with extra consensus weight."""
    return ct.weight_trusted_assemblers(candidates(spark, root)).select(*KEY, "header", "consensus_weight")


def kept_candidates(spark: SparkSession, root: str) -> DataFrame:
    return ct.filter_contig_depth(candidates(spark, root))


def filter_contig_depth(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose depth is at least a tenth of their assembly's longest contig's."""
    return kept_candidates(spark, root).select(*KEY, "length", "depth")


def trim_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Candidates with the repeated start removed from their end."""
    return ct.trim_overlaps(candidates(spark, root)).select(*KEY, "trimmed", "length", "seq")


def contig_distances(spark: SparkSession, root: str) -> DataFrame:
    """Directed and symmetric 51-mer share distances between a sample's kept candidates."""
    return ct.contig_distances(kept_candidates(spark, root))


class ConsensusInputs:
    """The shared intermediate tables of the consensus step for one folder of tables, from
    ``contigs`` or else its imported candidates."""

    def __init__(self, spark: SparkSession, root: str, contigs: DataFrame | None = None):
        # Reused several times below: materialise once in the checkpoint folder.
        self.contigs = cut_lineage(kept_candidates(spark, root) if contigs is None else ct.filter_contig_depth(contigs))
        self.distances = cut_lineage(ct.contig_distances(self.contigs))
        self.clusters = cut_lineage(ct.cluster_contigs(self.contigs, self.distances))
        self.weighted = ct.weight_circular_plasmids(self.contigs)
        self.verdicts = cut_lineage(ct.qc_clusters(self.clusters, self.weighted, self.distances, self.contigs))
        trimmed = ct.trim_overlaps(self.contigs.select(*KEY, "seq", "length")).select(*KEY, "length")
        passing = self.verdicts.filter("qc_pass").select("library_ID", "sample", "cluster_id")
        members = self.clusters.join(passing, ["library_ID", "sample", "cluster_id"]).join(trimmed, KEY)
        self.kept = cut_lineage(ct.drop_length_outliers(members))


def cluster_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage clusters of each sample's kept candidates."""
    c = ConsensusInputs(spark, root)
    return c.clusters


def qc_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail verdict of every cluster."""
    return ConsensusInputs(spark, root).verdicts


def drop_length_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Passing clusters' members whose trimmed length is near the cluster median."""
    return ConsensusInputs(spark, root).kept.select("library_ID", "sample", "cluster_id", "assembler", "subset", "rec_no", "length")


def cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: cluster counts and per passing cluster sizes, spread, median and MAD."""
    c = ConsensusInputs(spark, root)
    return ct.cluster_stats(c.verdicts, c.clusters, c.distances, c.kept)


def clustering_score(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: the mean of balance and tightness over passing clusters."""
    c = ConsensusInputs(spark, root)
    return ct.clustering_score(c.verdicts, c.clusters, c.distances, c.contigs)


def rank_assemblers(spark: SparkSession, root: str) -> DataFrame:
    """Per assembler of the ensemble: its failed runs, how many of the replicons that the
    cohort agrees on it recovered as exactly one contig, and its stray contigs."""
    named, c = candidates(spark, root), ConsensusInputs(spark, root)
    return ct.rank_assemblers(named, c.contigs, c.clusters, c.verdicts, c.kept)


# ---------------------------------------------------------------- consensus drafts


def drafts(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "draft_assemblies")
    return d.select(path_part("path", 1).alias("library_ID"), path_part("path", 3).alias("sample"), "path", "rec_no", "header", "seq")


def consensus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per consensus file: total bases, contig count and whether all are circular."""
    d = drafts(spark, root)
    return d.groupBy("path", "library_ID", "sample").agg(
        F.sum(F.length("seq")).cast("long").alias("consensus_assembly_bases"),
        F.count("*").alias("consensus_assembly_unitigs"),
        F.bool_and(F.array_contains(F.split("header", " "), "circular=true")).alias("consensus_assembly_fully_resolved"),
    ).drop("path")


CONSENSUS_STATS_SQL = """
SELECT split_part(path, '/', 2) AS library_ID, split_part(path, '/', 4) AS sample,
       sum(length(seq)) AS consensus_assembly_bases, count(*) AS consensus_assembly_unitigs,
       bool_and(list_contains(string_split(header, ' '), 'circular=true')) AS consensus_assembly_fully_resolved
FROM draft_assemblies GROUP BY path
"""


def export_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Draft contigs written back as one FASTA file per input file, then read back."""
    d = read_table(spark, root, "draft_assemblies")
    out = run_dir(spark, "fasta")
    fasta.export_fasta(d, out)
    return fasta.read_fasta_records(spark, out)


EXPORT_CONTIGS_SQL = "SELECT path, rec_no, header, seq FROM draft_assemblies"


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """Draft contigs stored by library, assembly type and sample, read back."""
    d = drafts(spark, root).select("library_ID", F.lit("hybrid").alias("assembly_type"), "sample", "rec_no", "header", "seq")
    out = run_dir(spark, "results")
    fasta.write_results(d, out)
    return fasta.read_results(spark, out).select("library_ID", "assembly_type", "sample", "rec_no", "header", "seq")


WRITE_RESULTS_SQL = """
SELECT split_part(path, '/', 2) AS library_ID, 'hybrid' AS assembly_type, split_part(path, '/', 4) AS sample,
       rec_no, header, seq FROM draft_assemblies
"""


def contig_read_depth(spark: SparkSession, root: str, k: int = 21) -> DataFrame:
    """Per draft contig: number of k-mer windows and the lower median of their counts
    among the sample's kept long reads."""
    d = drafts(spark, root).select("library_ID", "sample", "rec_no", "seq")
    key, words = ["library_ID", "sample"], word_columns(k)
    counts = kmer_counts(hybrid_long_reads(spark, root), key, "seq", k)
    runs = hybrid_long_runs(spark, root).select(*key, F.lit(True).alias("has_run")).distinct()
    # Spark takes k-mers for as small as the reads' file, so it must be told not to broadcast them.
    wins = kmer_windows(d, [*key, "rec_no"], "seq", k).join(runs, key, "left")
    hits = wins.join(counts.hint("merge"), [*key, *words], "left").select(*key, "rec_no", "has_run", F.coalesce("count", F.lit(0)).alias("c"))
    # Lower median from a histogram of window counts per contig: bounded by distinct counts.
    hist = hits.groupBy("library_ID", "sample", "rec_no", "has_run", "c").agg(F.count("*").alias("_n"))
    up = Window.partitionBy("library_ID", "sample", "rec_no").orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(up)).withColumn("_tot", F.sum("_n").over(Window.partitionBy("library_ID", "sample", "rec_no")))
    med = hist.filter(F.col("_cum") * 2 >= F.col("_tot")).groupBy("library_ID", "sample", "rec_no").agg(
        F.min("c").alias("_med"), F.first("_tot").alias("windows"), F.max("has_run").alias("_has_run")
    )
    all_contigs = d.select("library_ID", "sample", "rec_no")
    out = all_contigs.join(med, ["library_ID", "sample", "rec_no"], "left")
    return out.select(
        "library_ID",
        "sample",
        "rec_no",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.when(F.col("_has_run"), F.col("_med")).cast("long").alias("depth"),
    )


def hybrid_long_runs(spark: SparkSession, root: str) -> DataFrame:
    """(library_ID, sample, run) of every hybrid sample's long-read runs, from the built sheets."""
    sheets = cat.build_sample_sheets(cat.project_runinfo(read_table(spark, root, "run_catalogue")), read_table(spark, root, "sheet_rows"))
    named = sheets.filter((F.col("assembly_type") == "hybrid") & F.col("long_filename").isNotNull() & F.col("library_ID").isNotNull() & F.col("sample").isNotNull())
    return named.select("library_ID", "sample", F.regexp_replace("long_filename", r"\.fastq\.gz\z", "").alias("run")).distinct()


def hybrid_long_reads(spark: SparkSession, root: str) -> DataFrame:
    """Every hybrid sample's long reads that pass quality control, run by run, as one set: the
    column ``run`` is {library_ID}/{sample}, and read numbers stay unique."""
    key = ["library_ID", "sample"]
    reads = rd.ingest_long_reads(read_table(spark, root, "long_read_records"))
    return sample_long_reads(hybrid_long_runs(spark, root), reads).select(*key, *reads.columns)


def sample_long_reads(runs: DataFrame, reads: DataFrame) -> DataFrame:
    kept = lr.kept_long_reads(reads.join(runs.select("run").distinct(), "run", "left_semi"))
    # A sample has a few runs.
    place = F.row_number().over(Window.partitionBy("library_ID", "sample").orderBy("run")) - 1
    rows = kept.join(runs.withColumn("place", place), "run")
    return rows.withColumns({"run": F.concat_ws("/", "library_ID", "sample"), "read_ord": F.col("read_ord") + F.col("place") * (1 << 40)}).drop("place")


METRICS_COLUMNS = [
    "path", "input_read_count", "input_read_bases", "input_read_n50", "pass_cluster_count", "fail_cluster_count",
    "overall_clustering_score", "untrimmed_cluster_size", "untrimmed_cluster_distance", "trimmed_cluster_size",
    "trimmed_cluster_median", "trimmed_cluster_mad", "consensus_assembly_bases", "consensus_assembly_unitigs",
    "consensus_assembly_fully_resolved", "library_ID", "sample", "assembly_date", "assembler", "assembly_type",
]


def assembly_metrics(spark: SparkSession, root: str, run_date: str | None = None, assembler: str = "Autocycler") -> DataFrame:
    """The 20-column metrics row per hybrid sample: kept long-read statistics, cluster
    statistics, clustering score and consensus statistics, led by the polished FASTA's
    path. ``run_date`` (yyyyMMdd) defaults to the current date."""
    return metrics_rows(hybrid_long_reads(spark, root), ConsensusInputs(spark, root), consensus_stats(spark, root), run_date, assembler)


def metrics_rows(reads: DataFrame, c: ConsensusInputs, cons: DataFrame, run_date: str | None = None, assembler: str = "Autocycler") -> DataFrame:
    """The metrics row of each sample from its long reads, clusters and consensus statistics."""
    names = reads.select("library_ID", "sample", "run").distinct()
    rstats = lr.read_stats(reads).join(names, "run").drop("run")
    cstats = ct.cluster_stats(c.verdicts, c.clusters, c.distances, c.kept)
    score = ct.clustering_score(c.verdicts, c.clusters, c.distances, c.contigs)
    # Samples with an assembly: clusters from their candidates or a consensus draft.
    samples = cstats.select("library_ID", "sample").unionByName(cons.select("library_ID", "sample")).distinct()
    k = ["library_ID", "sample"]
    out = samples.join(rstats, k, "left").join(cstats, k, "left").join(score, k, "left").join(cons, k, "left")
    date = F.lit(run_date) if run_date else F.date_format(F.current_date(), "yyyyMMdd")
    path = F.concat(F.lit("results/"), F.col("library_ID"), F.lit("/hybrid_assembly/"), F.col("sample"), F.lit("/qc/Polypolish/"), F.col("sample"), F.lit("_polypolish.fasta"))
    return out.select(
        path.alias("path"),
        *[c_ for c_ in METRICS_COLUMNS[1:15]],
        "library_ID",
        "sample",
        date.alias("assembly_date"),
        F.lit(assembler).alias("assembler"),
        F.lit("hybrid").alias("assembly_type"),
    )


def export_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each hybrid sample's metrics row written as a tab-separated file with its header
    (lists joined by ','), one file per sample; returns the written rows as text."""
    return write_metrics(assembly_metrics(spark, root), run_dir(spark, "metrics"))


def write_metrics(metrics: DataFrame, out: str) -> DataFrame:
    lists = [f.name for f in metrics.schema if f.dataType.typeName() == "array"]
    text = cut_lineage(metrics.select(*((F.array_join(F.col(c).cast("array<string>"), ",") if c in lists else F.col(c).cast("string")).alias(c) for c in METRICS_COLUMNS)))
    lines = F.array(F.lit("\t".join(METRICS_COLUMNS)), F.array_join(F.array(*METRICS_COLUMNS), "\t", ""))
    path = F.concat("library_ID", F.lit("/"), "sample", F.lit("/autocycler_assembly_metrics.tsv"))
    publish_text(text, out, path, ["path"], F.array_join(lines, "\n"))
    return text


class ConsensusGraph:
    """The unitig graph, paths and anchors of the kept, trimmed cluster members."""

    def __init__(self, spark: SparkSession, root: str, k: int = 51, contigs: DataFrame | None = None):
        from isoforge.operators import consensus as cs

        self.inputs = c = ConsensusInputs(spark, root, contigs)
        trimmed = ct.trim_overlaps(c.contigs.select(*KEY, "seq", "length", "circular")).select(*KEY, "seq", "circular")
        members = c.kept.select(*KEY, "cluster_id")
        self.members = cut_lineage(trimmed.join(members, KEY))
        weights = ct.weight_trusted_assemblers(c.contigs.select(*KEY, "header")).select(*KEY, "consensus_weight")
        self.weighted = self.members.join(weights, KEY)
        unitigs, paths = cs.compress_assemblies(self.members.select(*KEY, "seq", "circular"), k)
        self.unitigs = cut_lineage(unitigs)
        self.paths = cut_lineage(paths)
        self.anchors = cs.find_anchors(self.paths, self.members.select(*KEY, "cluster_id"))
        self.k = k


def compress_assemblies(spark: SparkSession, root: str) -> DataFrame:
    """One unitig graph per sample from all its candidate contigs, untrimmed; each contig a
    path of whole unitigs that spells it. Returns the path steps with each unitig's length."""
    from isoforge.operators import consensus as cs

    unitigs, paths = cs.compress_assemblies(candidates(spark, root).select(*KEY, "seq", "circular"))
    return paths.join(unitigs.select("library_ID", "sample", "unitig", "length"), ["library_ID", "sample", "unitig"])


def find_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Unitigs found exactly once in every contig of a cluster."""
    g = ConsensusGraph(spark, root)
    return g.anchors.join(g.unitigs.select("library_ID", "sample", "unitig", "length"), ["library_ID", "sample", "unitig"])


def resolve_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's consensus path of unitig steps between its anchors."""
    from isoforge.operators import consensus as cs

    g = ConsensusGraph(spark, root)
    return cs.resolve_bridges(g.paths, g.members.select(*KEY, "cluster_id"), g.anchors, g.weighted)


def combine_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One consensus sequence per passing cluster with circular and resolved flags."""
    from isoforge.operators import consensus as cs

    g = ConsensusGraph(spark, root)
    resolved = cs.resolve_bridges(g.paths, g.members.select(*KEY, "cluster_id"), g.anchors, g.weighted)
    return cs.combine_clusters(resolved, g.unitigs, g.k)


def consensus_assembly(spark: SparkSession, root: str) -> DataFrame:
    """The whole consensus step per hybrid sample: imported candidates compressed, clustered,
    checked, trimmed, resolved and combined into one draft, with each contig's depth
    from the sample's kept long reads (lower median of its 21-mer counts)."""
    return with_depth(consensus_of(ConsensusGraph(spark, root)), hybrid_long_reads(spark, root))


def consensus_of(g: ConsensusGraph) -> DataFrame:
    """One sequence per passing cluster of a consensus graph."""
    from isoforge.operators import consensus as cs

    resolved = cs.resolve_bridges(g.paths, g.members.select(*KEY, "cluster_id"), g.anchors, g.weighted)
    return cut_lineage(cs.combine_clusters(resolved, g.unitigs, g.k))


def with_depth(draft: DataFrame, reads: DataFrame, k: int = 21) -> DataFrame:
    """Consensus contigs with the lower median count of their k-mers among the sample's reads,
    taken from a histogram of counts."""
    key, words = ["library_ID", "sample"], word_columns(k)
    counts = kmer_counts(reads, key, "seq", k)
    wins = kmer_windows(draft.select(*key, "cluster_id", "seq"), [*key, "cluster_id"], "seq", k)
    known = reads.select(*key).distinct()
    hits = wins.join(known, key).join(counts.hint("merge"), [*key, *words], "left").select(*key, "cluster_id", F.coalesce("count", F.lit(0)).alias("c"))
    hist = hits.groupBy(*key, "cluster_id", "c").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*key, "cluster_id")
    hist = hist.withColumn("_cum", F.sum("_n").over(w.orderBy("c").rowsBetween(Window.unboundedPreceding, 0))).withColumn("_tot", F.sum("_n").over(w))
    depth = hist.filter(F.col("_cum") * 2 >= F.col("_tot")).groupBy(*key, "cluster_id").agg(F.min("c").cast("long").alias("depth"))
    return draft.join(depth, [*key, "cluster_id"], "left").select(*key, F.col("cluster_id").alias("contig_id"), "length", "circular", "resolved", "depth", "seq")


def candidate_assemblies(spark: SparkSession, root: str, ks=(41, 61), min_count: int = 3) -> DataFrame:
    """The assembly ensemble of every hybrid sample: for each read subset and each k, a
    de Bruijn assembly of the subset's kept long reads (solid k-mers seen ``min_count``
    times, graph cleaned and compacted), plus the imported candidate contigs."""
    return ensemble(spark, root, ks, min_count).drop("header")


def ensemble(spark: SparkSession, root: str, ks=(41, 61), min_count: int = 3) -> DataFrame:
    """The rows of ``candidate_assemblies`` with the FASTA headers that carry weights."""
    from isoforge.operators.unitigs import clean_graph as clean_edges

    kept = cut_lineage(hybrid_long_reads(spark, root))
    runs = kept.select("run", "library_ID", "sample").distinct()
    subsets = lr.subsample_reads(kept, lr.estimate_genome_size(kept))
    sub_reads = cut_lineage(
        kept.join(subsets.select("run", "subset", "read_ord"), ["run", "read_ord"]).select(
            F.concat("run", F.lit("|"), "subset").alias("asm"), "seq"
        )
    )
    built = []
    for k in ks:
        units = clean_edges(lr.solid_edges(sub_reads, k, min_count, key="asm"), k, key=("asm",))
        # A circular contig holds each base once, without the overlap that closes it.
        once = F.when(F.col("circular"), F.expr("substring(seq, 1, edges)")).otherwise(F.col("seq"))
        built.append(units.withColumn("seq", once).withColumn("length", F.length("seq")).withColumn("assembler", F.lit(f"debruijn_k{k}")))
    assembled = built[0]
    for b in built[1:]:
        assembled = assembled.unionByName(b)
    assembled = assembled.withColumn("run", F.split("asm", r"\|")[0]).withColumn("subset", F.split("asm", r"\|")[1]).join(runs, "run")
    order = Window.partitionBy("library_ID", "sample", "assembler", "subset").orderBy(F.col("length").desc(), "seq")
    assembled = assembled.select(
        "library_ID", "sample", "assembler", "subset", (F.row_number().over(order) - 1).cast("int").alias("rec_no"),
        "length", "depth", "circular", "seq", F.lit(False).alias("imported"),
    ).withColumn("header", F.concat(F.lit(">"), F.col("rec_no") + 1))
    imported = candidates(spark, root).select(
        "library_ID", "sample", "assembler", "subset", "rec_no", "length", "depth", "circular", "seq", F.lit(True).alias("imported"), "header"
    )
    return assembled.unionByName(imported)


def hybrid_assembly(spark: SparkSession, root: str) -> DataFrame:
    """The hybrid pipeline per sample: consensus of the built and imported assemblies, clean short
    reads aligned to it with gaps and over circular origins, placements filtered by insert size,
    pileup and confident changes. Returns the polished contigs with their number of changes;
    they are written as one FASTA file per sample, beside its metrics row."""
    from isoforge.plans.polish import clean_hybrid_mates

    key = ["library_ID", "sample"]
    graph = ConsensusGraph(spark, root, contigs=ensemble(spark, root))
    draft = consensus_of(graph).select(*key, F.col("cluster_id").cast("string").alias("contig_id"), F.col("cluster_id").alias("rec_no"), "circular", "resolved", "seq")
    mates = clean_hybrid_mates(spark, root).join(draft.select(*key).distinct(), key, "left_semi")
    polished = cut_lineage(polish_draft(draft, cut_lineage(mates)))
    out = run_dir(spark, "hybrid")
    name = F.concat("library_ID", F.lit("/"), "sample", F.lit("_polypolish.fasta"))
    header = F.concat(F.lit(">"), "contig_id", F.lit(" length="), F.length("seq"), F.lit(" circular="), F.col("circular").cast("string"))
    fasta.export_fasta(polished.withColumns({"path": name, "header": header}), out)
    stats = polished.groupBy(*key).agg(
        F.sum(F.length("seq")).alias("consensus_assembly_bases"), F.count("*").alias("consensus_assembly_unitigs"), F.bool_and("resolved").alias("consensus_assembly_fully_resolved")
    )
    write_metrics(metrics_rows(hybrid_long_reads(spark, root), graph.inputs, stats), out)
    return polished.select(*key, "contig_id", F.length("seq").alias("length"), "circular", "changes", "seq")


def polish_draft(draft: DataFrame, mates: DataFrame) -> DataFrame:
    """Contigs (library_ID, sample, contig_id, circular, seq) changed where the aligned reads
    clearly agree on another base, an insertion or a deletion."""
    from isoforge.operators import polish as pl
    from isoforge.operators.align import align_reads as place

    placed = place(mates, draft.select("library_ID", "sample", "contig_id", "circular", "seq"))
    placed = cut_lineage(placed.withColumn("line_no", F.monotonically_increasing_id()))
    kept = cut_lineage(pl.filter_alignments(placed, pl.insert_size_bounds(placed)))
    circles = draft.filter("circular").select("library_ID", "sample", "contig_id", F.length("seq").alias("contig_length"))
    return pl.apply_changes(draft, pl.polish_changes(pl.pileup(kept, circles=circles), draft))
