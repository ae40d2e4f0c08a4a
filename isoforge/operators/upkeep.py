"""What a running cohort needs redone: outdated sheet rows, broken downloads, steps to rerun."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoforge.operators.catalog import attach_read_files, expected_outputs, sheet_samples, stored_sheets

READ_FILES = ["short_R1_filename", "short_R2_filename", "long_filename"]


def outdated_sheet_rows(sheet_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Stored sheet rows whose BioSample the catalogue (``current``, as classify_samples gives
    it) now puts in another sheet or fills with other runs. Of repeated rows the earliest line
    counts. Rows without a BioSample, or with one the catalogue doesn't have, are left out."""
    stored = stored_sheets(sheet_rows).filter("BioSample is not null")
    stored = stored.groupBy("assembly_type", "BioSample").agg(F.min(F.struct("line_no", *READ_FILES)).alias("old"))
    now = current.select("BioSample", F.col("assembly_type").alias("new_type"), *READ_FILES)
    moved = F.col("assembly_type") != F.col("new_type")
    other = reduce(Column.__or__, (~F.col(f"old.{c}").eqNullSafe(F.col(c)) for c in READ_FILES))
    found = stored.join(now, "BioSample").filter(moved | other)
    return found.select("assembly_type", "BioSample", "new_type", F.when(moved, "type").otherwise("runs").alias("change"), *READ_FILES)


def _mate_file(path: Column) -> Column:
    """The other mate's file name, null for files that aren't of a pair."""
    for own, other in (("_1.fastq.gz", "_2.fastq.gz"), ("_2.fastq.gz", "_1.fastq.gz")):
        mate = F.when(path.endswith(own), F.concat(F.expr(f"left(path, length(path) - {len(own)})"), F.lit(other)))
        found = mate if own == "_1.fastq.gz" else F.coalesce(found, mate)
    return found


def find_broken_downloads(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Faults that a stopped download leaves in read files: one row per file and fault.

    ``listing`` has path and size of the files on disk, ``records`` file, rec_no, seq and qual
    of the imported ones. A file can be empty, still uncompressed ('unpacked'), without its
    mate's file, 'cut_off' within its last record, or have fewer records than its mate."""
    path = F.col("path")
    listed = listing.select("path", F.col("size").alias("size"), F.lit(True).alias("listed"))
    wanted = listed.filter(path.startswith("reads/") & (path.endswith(".fastq.gz") | path.endswith(".fastq"))).select("path")
    last = F.max(F.struct("rec_no", (F.length("seq") != F.length("qual")).alias("cut")))["cut"]
    held = records.groupBy(F.col("file").alias("path")).agg(F.count("*").alias("records"), last.alias("cut"))
    files = wanted.unionByName(held.select("path")).distinct().join(listed, "path", "left").join(held, "path", "left")
    files = files.withColumn("mate", _mate_file(path))
    mates = listed.select(F.col("path").alias("mate"), F.col("listed").alias("mate_listed"))
    counts = held.select(F.col("path").alias("mate"), F.col("records").alias("mate_records"))
    files = files.join(mates, "mate", "left").join(counts, "mate", "left")
    faults = {
        "empty": F.col("size") == 0,
        "unpacked": path.endswith(".fastq"),
        "no_mate": F.col("listed") & F.col("mate").isNotNull() & F.col("mate_listed").isNull(),
        "cut_off": F.col("cut"),
        "fewer_records": F.col("records") < F.col("mate_records"),
    }
    found = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())))
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    for ending in (r"\.gz\z", r"\.fastq\z", r"_[12]\z"):
        name = F.regexp_replace(name, ending, "")
    return files.select("path", F.explode(found).alias("fault"), name.alias("accession"))


# Endings of deliverables by the step that makes them, and each step's inputs: endings of
# deliverables, or mates of read files (0 is the long read file).
STEP_OUTPUTS = {
    "short_qc": ["_R1_clean.fastq.gz", "_R2_clean.fastq.gz", "_fastp_report.html", "_fastp_report.json"],
    "long_qc": ["_long_clean.fastq.gz"],
    "assembly": ["/consensus_assembly.fasta", "/Unicycler/assembly.fasta"],
    "polish": ["_polypolish.fasta"],
    "metrics": ["/autocycler_assembly_metrics.tsv"],
}
STEP_INPUTS = {
    "hybrid": {"short_qc": [1, 2], "long_qc": [0], "assembly": ["long_qc"], "polish": ["assembly", "short_qc"], "metrics": ["assembly", "polish"]},
    "short": {"short_qc": [1, 2], "assembly": ["short_qc"]},
}


def plan_reruns(sheet_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Steps each sheet sample still has to run, with the first reason that applies: a result
    is 'missing', an input is newer than the oldest result ('outdated'), or an input's own
    step must run ('upstream'). A step is blocked without its read files, or behind a blocked
    step. One pass collects a sample's files; the steps are then worked out in its row."""
    key = ["assembly_type", "library_ID", "sample"]
    outputs = expected_outputs(sheet_samples(sheet_rows)).join(listing.select("path", "modified"), "path", "left")
    step = reduce(lambda found, s: found.when(reduce(Column.__or__, (F.col("path").endswith(e) for e in STEP_OUTPUTS[s])), s), STEP_OUTPUTS, F)
    outputs = outputs.select(*key, step.alias("part"), F.col("path").endswith(".fastq.gz").alias("is_reads"), "modified", F.lit(True).alias("present"))
    inputs = attach_read_files(sheet_rows, listing).join(listing.select("path", "modified"), "path", "left")
    inputs = inputs.select(*key, F.col("mate").cast("string").alias("part"), F.lit(True).alias("is_reads"), "modified", "present")
    made, parts = {}, [*STEP_OUTPUTS, "0", "1", "2"]
    for part in parts:
        own = F.col("part") == part
        made[f"{part}_lacks"] = F.coalesce(F.max(F.when(own, F.col("modified").isNull())), F.lit(True))
        made[f"{part}_oldest"] = F.min(F.when(own, F.col("modified")))
        # QC reports are no input of any step.
        made[f"{part}_newest"] = F.max(F.when(own & (F.col("is_reads") | (F.col("part") != "short_qc")), F.col("modified")))
        made[f"{part}_present"] = F.coalesce(F.max(F.when(own, F.col("present"))), F.lit(False))
    samples = outputs.unionByName(inputs).groupBy(*key).agg(*(c.alias(n) for n, c in made.items())).join(sheet_samples(sheet_rows), key, "left_semi")
    rows = None
    for kind, steps in STEP_INPUTS.items():
        of_kind, found = samples.filter(F.col("assembly_type") == kind), []
        for name, needs in steps.items():
            newer = reduce(Column.__or__, (F.coalesce(F.col(f"`{n}_newest`") > F.col(f"{name}_oldest"), F.lit(False)) for n in needs))
            earlier = [n for n in needs if isinstance(n, str)]
            upstream = reduce(Column.__or__, (F.col(f"{n}_reason").isNotNull() for n in earlier), F.lit(False))
            no_reads = reduce(Column.__or__, (~F.col(f"`{n}_present`") for n in needs if isinstance(n, int)), F.lit(False))
            behind = reduce(Column.__or__, (F.col(f"{n}_blocked") for n in earlier), F.lit(False))
            reason = F.when(F.col(f"{name}_lacks"), "missing").when(newer, "outdated").when(upstream, "upstream")
            of_kind = of_kind.withColumn(f"{name}_reason", reason).withColumn(f"{name}_blocked", F.col(f"{name}_reason").isNotNull() & (no_reads | behind))
            found.append(F.struct(F.lit(name).alias("step"), F.col(f"{name}_reason").alias("reason"), F.col(f"{name}_blocked").alias("blocked")))
        of_kind = of_kind.select(*key, F.inline(F.array(*found))).filter("reason is not null")
        rows = of_kind if rows is None else rows.unionByName(of_kind)
    return rows
