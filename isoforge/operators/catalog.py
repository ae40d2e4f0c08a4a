"""Run catalogue to sample sheets, download plans and deliverable tracking.

Every operator is a DataFrame -> DataFrame function. Top-1 choices are ``min`` over a
struct whose leading fields are the ranking key: a hash aggregate with map-side partial
aggregation, so a BioSample holding a large share of the rows is reduced on every map
task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.functions.columns import (
    LONG_SUFFIX,
    PAIRED_R1_SUFFIX,
    PAIRED_R2_SUFFIX,
    library_id,
    release_ts,
    sanitize_name,
)

RUNINFO_COLUMNS = [
    "bases",
    "BioProject",
    "BioSample",
    "SampleName",
    "LibraryStrategy",
    "LibrarySource",
    "LibraryLayout",
    "Run",
    "ReleaseDate",
]

SHEET_COLUMNS = [
    "BioSample",
    "BioProject",
    "sample",
    "library_ID",
    "short_R1_filename",
    "short_R2_filename",
    "long_filename",
]

ASSEMBLY_TYPES = ["hybrid", "long", "short"]


def stored_sheet_path(assembly_type: str) -> str:
    """Where the catalogue job keeps the sheet of one assembly type."""
    return f"samples/{assembly_type}_assembly/bioproject_{assembly_type}_samples.csv"


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


# ---------------------------------------------------------------- runs


def project_runinfo(runs: DataFrame, by=()) -> DataFrame:
    """Typed runs table: the nine catalogue columns, file and line, ``release_ts`` and the
    columns ``by``.

    A missing required column is an error. Text is kept exactly, but an empty field
    is null, as in the catalogue CSV.
    """
    require_columns(runs, RUNINFO_COLUMNS + ["source_file", "line_no"], "run catalogue")
    text = [c for c in RUNINFO_COLUMNS if c != "bases"]
    return runs.select(
        F.col("source_file").cast("string"),
        F.col("line_no").cast("long"),
        F.nullif(F.col("Run").cast("string"), F.lit("")).alias("Run"),
        F.col("bases").cast("long"),
        *[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in text if c != "Run"],
        *by,
    ).withColumn("release_ts", release_ts("ReleaseDate"))


def filter_wgs_genomic(runs: DataFrame) -> DataFrame:
    """Whole-genome sequencing of genomic material; exact, case- and space-sensitive."""
    return runs.filter((F.col("LibraryStrategy") == "WGS") & (F.col("LibrarySource") == "GENOMIC"))


def with_read_filenames(runs: DataFrame) -> DataFrame:
    """Read file names a run produces: two short files for PAIRED, one long file for SINGLE."""
    layout, run = F.col("LibraryLayout"), F.col("Run")
    return runs.select(
        "*",
        F.when(layout == "PAIRED", F.concat(run, F.lit(PAIRED_R1_SUFFIX))).alias("short_R1_filename"),
        F.when(layout == "PAIRED", F.concat(run, F.lit(PAIRED_R2_SUFFIX))).alias("short_R2_filename"),
        F.when(layout == "SINGLE", F.concat(run, F.lit(LONG_SUFFIX))).alias("long_filename"),
    )


def with_sample_name(runs: DataFrame) -> DataFrame:
    return runs.withColumn("sample", sanitize_name("SampleName"))


def with_library_id(runs: DataFrame) -> DataFrame:
    return runs.withColumn("library_ID", library_id("ReleaseDate", "BioProject"))


def best_run_per_layout(runs: DataFrame, keys=("BioSample", "LibraryLayout")) -> DataFrame:
    """Per (BioSample, LibraryLayout) of WGS genomic runs, the run with the most bases.

    Null bases rank below every number; ties go to the least (source_file, line_no).
    Rows with a null key drop.
    """
    keys = list(keys)
    cand = filter_wgs_genomic(runs)
    for k in keys:
        cand = cand.filter(F.col(k).isNotNull())
    payload = [c for c in cand.columns if c not in keys]
    rank = [
        F.col("bases").isNull().alias("_bases_null"),
        (-F.col("bases")).alias("_neg_bases"),
        F.col("source_file").alias("_sf"),
        F.col("line_no").alias("_ln"),
    ]
    best = cand.groupBy(*keys).agg(F.min(F.struct(*rank, *[F.col(c) for c in payload])).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def _layout_rank() -> F.Column:
    layout = F.col("LibraryLayout")
    return F.when(layout == "PAIRED", 0).when(layout == "SINGLE", 1).otherwise(2)


def collapse_biosample(best: DataFrame, by=()) -> DataFrame:
    """One row per BioSample, and value of ``by``, from its best run per layout.

    BioProject, sample and library_ID each come from the PAIRED run where not null
    there, else from the SINGLE run (then any other layout, by name), column by
    column. Short file names come from the PAIRED run, the long name from SINGLE.
    """
    rows = with_library_id(with_sample_name(best))
    rank = _layout_rank()

    def first_non_null(c: str):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(rank.alias("r"), F.col("LibraryLayout").alias("l"), F.col(c).alias("v"))))["v"].alias(c)

    paired = F.col("LibraryLayout") == "PAIRED"
    single = F.col("LibraryLayout") == "SINGLE"
    return rows.groupBy("BioSample", *by).agg(
        first_non_null("BioProject"),
        first_non_null("sample"),
        first_non_null("library_ID"),
        F.max(F.when(paired, F.concat("Run", F.lit(PAIRED_R1_SUFFIX)))).alias("short_R1_filename"),
        F.max(F.when(paired, F.concat("Run", F.lit(PAIRED_R2_SUFFIX)))).alias("short_R2_filename"),
        F.max(F.when(single, F.concat("Run", F.lit(LONG_SUFFIX)))).alias("long_filename"),
    ).select(*SHEET_COLUMNS, *by)


def assembly_type_of(r1="short_R1_filename", r2="short_R2_filename", long_="long_filename") -> F.Column:
    """hybrid: all three files; long: long file and a short file missing; short: both
    short files and no long file; otherwise null (the row belongs to no sheet)."""
    r1, r2, lg = F.col(r1), F.col(r2), F.col(long_)
    return (
        F.when(r1.isNotNull() & r2.isNotNull() & lg.isNotNull(), F.lit("hybrid"))
        .when(lg.isNotNull() & (r1.isNull() | r2.isNull()), F.lit("long"))
        .when(r1.isNotNull() & r2.isNotNull() & lg.isNull(), F.lit("short"))
    )


def classify_samples(collapsed: DataFrame) -> DataFrame:
    """Sort collapsed samples into the disjoint hybrid, long and short sheets."""
    return collapsed.withColumn("assembly_type", assembly_type_of()).filter(F.col("assembly_type").isNotNull())


def stored_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Rows of the three stored catalogue sheets, with their assembly type and line."""
    paths = [stored_sheet_path(t) for t in ASSEMBLY_TYPES]
    return sheet_rows.filter(F.col("path").isin(paths)).withColumn(
        "assembly_type", F.regexp_extract("path", r"^samples/([a-z]+)_assembly/", 1)
    )


def merge_sample_sheet(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Insert-if-absent per (assembly_type, BioSample): stored rows win, the earliest
    stored line first; new rows fill in absent BioSamples. A null BioSample counts as
    one value. Merging the result again with the same new rows changes nothing."""
    cols = SHEET_COLUMNS
    new_rows = new.select("assembly_type", F.lit(1).alias("_src"), F.lit(0).cast("long").alias("_ord"), *cols)
    if stored is None:
        return new_rows.select("assembly_type", *cols, F.lit(False).alias("from_store"))
    old_rows = stored.select("assembly_type", F.lit(0).alias("_src"), F.col("line_no").cast("long").alias("_ord"), *cols)
    both = old_rows.unionByName(new_rows)
    payload = [c for c in cols if c != "BioSample"]
    merged = both.groupBy("assembly_type", "BioSample").agg(
        F.min(F.struct("_src", "_ord", *payload)).alias("_w")
    )
    return merged.select(
        "assembly_type",
        "BioSample",
        *[F.col("_w")[c].alias(c) for c in payload],
        (F.col("_w")["_src"] == 0).alias("from_store"),
    ).select("assembly_type", *cols, "from_store")


def new_sheet_rows(runs: DataFrame, by=()) -> DataFrame:
    """Catalogue runs to classified sheet rows (filter, best run, collapse, classify), each
    value of the columns ``by`` on its own."""
    return classify_samples(collapse_biosample(best_run_per_layout(runs, ("BioSample", "LibraryLayout", *by)), by))


def build_sample_sheets(runs: DataFrame, sheet_rows: DataFrame | None = None) -> DataFrame:
    """The cohort's entry job: catalogue runs to the three sheets, merged insert-if-absent
    into the stored sheets."""
    new = new_sheet_rows(runs)
    stored = stored_sheets(sheet_rows) if sheet_rows is not None else None
    return merge_sample_sheet(stored, new).select(*SHEET_COLUMNS, "assembly_type")


# ---------------------------------------------------------------- sheets


def read_sample_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Every sheet of the hybrid and short folders with the columns their workflows need;
    repeated rows stay. Short sheets carry no long file name."""
    p = F.col("path")
    hybrid = p.startswith("samples/hybrid_assembly/") & p.endswith(".csv")
    short = p.startswith("samples/short_assembly/") & p.endswith(".csv")
    return sheet_rows.filter(hybrid | short).select(
        F.when(hybrid, F.lit("hybrid")).otherwise(F.lit("short")).alias("assembly_type"),
        "path",
        "line_no",
        "sample",
        "library_ID",
        "short_R1_filename",
        "short_R2_filename",
        F.when(hybrid, F.col("long_filename")).alias("long_filename"),
    )


def plan_downloads(sheet_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Every read file the stored sheets need, whether its accession is valid and whether
    it is on disk already. Only valid, absent files are to be fetched."""
    sheets = stored_sheets(sheet_rows)
    t = F.col("assembly_type")
    long_acc = sheets.filter(t.isin("hybrid", "long") & F.col("long_filename").isNotNull()).select(
        F.replace(F.col("long_filename"), F.lit(LONG_SUFFIX), F.lit("")).alias("accession"), F.lit("long").alias("kind")
    )
    short_acc = sheets.filter(t.isin("hybrid", "short") & F.col("short_R1_filename").isNotNull()).select(
        F.replace(F.col("short_R1_filename"), F.lit(PAIRED_R1_SUFFIX), F.lit("")).alias("accession"), F.lit("short").alias("kind")
    )
    acc = long_acc.unionByName(short_acc).distinct()
    mates = F.when(F.col("kind") == "long", F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))
    files = acc.select("accession", "kind", F.explode(mates).alias("mate")).withColumn(
        "path",
        F.concat(
            F.lit("reads/"),
            F.col("accession"),
            F.when(F.col("mate") == 0, F.lit(LONG_SUFFIX))
            .when(F.col("mate") == 1, F.lit(PAIRED_R1_SUFFIX))
            .otherwise(F.lit(PAIRED_R2_SUFFIX)),
        ),
    )
    on_disk = listing.select("path", F.lit(True).alias("_present"))
    return files.join(on_disk, "path", "left").select(
        "accession",
        "kind",
        "mate",
        "path",
        F.col("accession").rlike(r"^[A-Z0-9]+\z").alias("valid"),
        F.coalesce("_present", F.lit(False)).alias("present"),
    )


# Deliverables of a sample, relative to its result folder R = results/{library_ID}/{type}_assembly/{sample}.
COMMON_DELIVERABLES = [
    "qc/fastp/{sample}_R1_clean.fastq.gz",
    "qc/fastp/{sample}_R2_clean.fastq.gz",
    "logs/{sample}_fastp_report.html",
    "logs/{sample}_fastp_report.json",
]
HYBRID_DELIVERABLES = [
    "qc/Filtlong/{sample}_long_clean.fastq.gz",
    "assembly/Autocycler/autocycler_out/consensus_assembly.fasta",
    "qc/Polypolish/{sample}_polypolish.fasta",
    "stats/autocycler_assembly_metrics.tsv",
]
SHORT_DELIVERABLES = [
    "assembly/Unicycler/assembly.fasta",
]


def _deliverable_paths(templates):
    parts = []
    for t in templates:
        pieces = t.split("{sample}")
        cols = [F.lit(pieces[0])]
        for rest in pieces[1:]:
            cols += [F.col("sample"), F.lit(rest)]
        parts.append(F.concat(F.col("_root"), F.lit("/"), *cols))
    return F.array(*parts)


def sheet_samples(sheet_rows: DataFrame) -> DataFrame:
    """Distinct (assembly_type, library_ID, sample) of all hybrid and short sheets,
    hand-written ones included; library and sample pair row by row."""
    p = F.col("path")
    return (
        sheet_rows.filter(p.endswith(".csv") & (p.startswith("samples/hybrid_assembly/") | p.startswith("samples/short_assembly/")))
        .filter(F.col("sample").isNotNull() & F.col("library_ID").isNotNull())
        .select(
            F.when(p.startswith("samples/hybrid_assembly/"), F.lit("hybrid")).otherwise(F.lit("short")).alias("assembly_type"),
            "library_ID",
            "sample",
        )
        .distinct()
    )


def expected_outputs(samples: DataFrame) -> DataFrame:
    """One row per deliverable each sample should have: 8 for hybrid, 5 for short."""
    root = F.concat(F.lit("results/"), F.col("library_ID"), F.lit("/"), F.col("assembly_type"), F.lit("_assembly/"), F.col("sample"))
    with_root = samples.withColumn("_root", root)
    paths = F.when(
        F.col("assembly_type") == "hybrid", _deliverable_paths(COMMON_DELIVERABLES + HYBRID_DELIVERABLES)
    ).otherwise(_deliverable_paths(COMMON_DELIVERABLES + SHORT_DELIVERABLES))
    return with_root.select("assembly_type", "library_ID", "sample", F.explode(paths).alias("path"))


def pending_work(sheet_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Deliverables that are not on disk: what a restart must make again."""
    expected = expected_outputs(sheet_samples(sheet_rows))
    return expected.join(listing.select("path"), "path", "left_anti").select("assembly_type", "library_ID", "sample", "path")


def sample_status(sheet_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per sheet sample: expected, present and empty deliverables, and a status."""
    expected = expected_outputs(sheet_samples(sheet_rows))
    found = expected.join(listing.select("path", "size"), "path", "left")
    agg = found.groupBy("assembly_type", "library_ID", "sample").agg(
        F.count("*").cast("int").alias("expected"),
        F.count("size").cast("int").alias("present"),
        F.count_if(F.col("size") == 0).cast("int").alias("empty"),
    )
    status = (
        F.when((F.col("present") == F.col("expected")) & (F.col("empty") == 0), F.lit("done"))
        .when(F.col("present") == 0, F.lit("not_started"))
        .otherwise(F.lit("partial"))
    )
    return agg.withColumn("status", status)


def attach_read_files(sheet_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Each sheet sample's read file paths, looked up by (library_ID, sample), whether
    they exist with content, and whether the sample name is shared by another library."""
    sheets = read_sample_sheets(sheet_rows)
    files = sheets.select(
        "assembly_type",
        "library_ID",
        "sample",
        "path",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("mate"), F.col("short_R1_filename").alias("file")),
                F.struct(F.lit(2).alias("mate"), F.col("short_R2_filename").alias("file")),
                F.struct(F.lit(0).alias("mate"), F.col("long_filename").alias("file")),
            )
        ).alias("f"),
    ).filter(F.col("f.file").isNotNull())
    keys = ["assembly_type", "library_ID", "sample", F.col("f.mate").alias("mate")]
    chosen = files.groupBy(*keys).agg(F.min(F.struct("path", "line_no", F.col("f.file").alias("file"))).alias("_w"))
    chosen = chosen.select("assembly_type", "library_ID", "sample", "mate", F.concat(F.lit("reads/"), F.col("_w.file")).alias("path"))
    names = chosen.groupBy("assembly_type", "sample").agg(
        (F.count_distinct("library_ID") + F.max(F.col("library_ID").isNull().cast("int"))).alias("_libs")
    )
    with_names = chosen.join(names, ["assembly_type", "sample"], "left")
    present = listing.filter(F.col("size") > 0).select("path", F.lit(True).alias("_present"))
    return with_names.join(present, "path", "left").select(
        "assembly_type",
        "library_ID",
        "sample",
        F.col("mate").cast("int"),
        "path",
        F.coalesce("_present", F.lit(False)).alias("present"),
        (F.col("sample").isNotNull() & (F.col("_libs") > 1)).alias("shared_name"),
    )


def sample_name_collisions(sheets: DataFrame) -> DataFrame:
    """(assembly_type, sample) pairs that two or more distinct BioSamples share; such
    samples would mix their results. same_library marks a shared result folder too."""
    rows = sheets.filter(F.col("BioSample").isNotNull() & F.col("sample").isNotNull())
    per_lib = rows.groupBy("assembly_type", "sample", "library_ID").agg(F.count_distinct("BioSample").alias("_n"))
    lib_flag = per_lib.groupBy("assembly_type", "sample").agg(
        F.max(F.col("library_ID").isNotNull() & (F.col("_n") >= 2)).alias("same_library")
    )
    groups = rows.groupBy("assembly_type", "sample").agg(
        F.count_distinct("BioSample").alias("n_biosamples"), F.sort_array(F.collect_set("BioSample")).alias("biosamples")
    ).filter(F.col("n_biosamples") >= 2)
    return groups.join(lib_flag, ["assembly_type", "sample"], "left").select(
        "assembly_type", "sample", "n_biosamples", "biosamples", F.coalesce("same_library", F.lit(False)).alias("same_library")
    )
