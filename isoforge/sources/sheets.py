"""Catalogue and sample-sheet files: read run catalogue CSVs, write and read sheet CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.operators.catalog import ASSEMBLY_TYPES, RUNINFO_COLUMNS, SHEET_COLUMNS, project_runinfo, stored_sheet_path
from isoforge.sources.publish import publish_text
from isoforge.sources.text import read_csv_by_name, read_lines


# Values keep their outer spaces, and quotes are doubled as other CSV readers expect.
VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def read_runinfo_csv(spark: SparkSession, paths) -> DataFrame:
    """Load run catalogue CSVs of any number of projects into the typed runs table.

    Columns bind by header name, every value is read as text (no inference, so names
    made of digits stay text) and a file lacking a required column is an error.
    """
    raw = read_csv_by_name(spark, paths, RUNINFO_COLUMNS, required=RUNINFO_COLUMNS)
    raw = raw.withColumn("source_file", F.regexp_extract("file", r"([^/]*)\z", 1)).drop("file")
    return project_runinfo(raw.withColumn("bases", F.col("bases").cast("long")))


def write_runinfo_csv(runs: DataFrame, out_dir: str) -> str:
    """Write catalogue rows back as one CSV folder per source file (header included)."""
    (
        runs.select("source_file", "line_no", *RUNINFO_COLUMNS)
        .repartition("source_file")
        .sortWithinPartitions("source_file", "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .partitionBy("source_file")
        .option("header", True)
        .csv(out_dir)
    )
    return out_dir


def write_sample_sheets(sheets: DataFrame, out_root: str) -> DataFrame:
    """Write the hybrid, long and short sheets as one CSV file each, with a header also when
    empty: ``{out_root}/samples/{type}_assembly/bioproject_{type}_samples.csv``. A sheet that
    is there already is replaced as a whole. Rows are in order of BioSample."""
    spark = sheets.sparkSession
    line = F.to_csv(F.struct(*SHEET_COLUMNS), {"emptyValue": "", **VERBATIM})
    key = F.col("BioSample").isNotNull().cast("int")
    rows = sheets.filter(F.col("assembly_type").isin(ASSEMBLY_TYPES)).select("assembly_type", key.alias("known"), "BioSample", line.alias("value"))
    heads = spark.createDataFrame([(t, -1, None, ",".join(SHEET_COLUMNS)) for t in ASSEMBLY_TYPES], rows.schema)
    path = F.concat(F.lit("samples/"), "assembly_type", F.lit("_assembly/bioproject_"), "assembly_type", F.lit("_samples.csv"))
    return publish_text(heads.unionByName(rows), out_root, path, ["known", "BioSample", "value"])


def read_written_sheets(spark: SparkSession, out_root: str) -> DataFrame:
    """Read the three written sheets back as text: one row per data line with the sheet
    path, the data line's 0-based position in the sheet and its seven values."""
    paths = [stored_sheet_path(t) for t in ASSEMBLY_TYPES]
    lines = read_lines(spark, [f"{out_root}/{p}" for p in paths]).filter(F.col("line_no") > 0)
    schema = ", ".join(f"`{c}` STRING" for c in SHEET_COLUMNS)
    rows = lines.select(F.substring_index("file", "/", -3).alias("path"), (F.col("line_no") - 1).alias("line_no"), F.from_csv("line", schema, VERBATIM).alias("row"))
    return rows.select("path", "line_no", "row.*")
