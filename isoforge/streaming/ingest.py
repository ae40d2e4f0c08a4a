"""Structured Streaming jobs: read files as they land and sheets as catalogues arrive.

Both read a folder of Parquet files with the file source, many files per micro-batch in
arrival order; within a batch, an earlier file still wins over a later one. The streaming checkpoint records which files were processed, so a
restart resumes after them and a file seen again is not read twice. Files count whatever
their modification time, since download tools often keep the remote one. Each micro-batch
writes into its own ``batch={id}`` folder with overwrite, so replaying a batch after a
failure rewrites the same folder instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isoforge.functions.columns import valid_fastq
from isoforge.operators import catalog as cat
from isoforge.operators import reads as rd
from isoforge.sources.fastq import READS_SCHEMA

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("rec_no", T.LongType()),
        T.StructField("name_line", T.StringType()),
        T.StructField("seq", T.StringType()),
        T.StructField("sep_line", T.StringType()),
        T.StructField("qual", T.StringType()),
    ]
)


# The file source ignores files that are older than the newest one by more than this.
ANY_AGE = "36500d"
# A batch takes seconds however little it holds, so that files that wait are taken together.
BATCH_FILES = 1000


def _run_once(query) -> None:
    query.processAllAvailable()
    query.stop()


def _landed(spark: SparkSession, schema: T.StructType, landing: str) -> DataFrame:
    """Stream of the rows of files in ``landing``, with their file's place in order of arrival."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", BATCH_FILES).option("maxFileAge", ANY_AGE).parquet(landing)
    return files.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("landed"))


def _first_landed(records: DataFrame, keys: list[str]) -> DataFrame:
    """``records`` without those whose keys an earlier file of the batch holds."""
    files = records.groupBy(*keys).agg(F.min("landed").alias("first"), F.max("landed").alias("last"))
    repeated = files.filter("first < last").drop("last")
    return records.join(repeated, keys, "left").filter("first is null or landed = first").drop("first")


def stream_read_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Ingest FASTQ record files as they land in ``landing``: valid records are appended
    to ``{out}/reads`` (partitioned by batch and run), malformed ones to
    ``{out}/quarantine``. Short-read files ('_1'/'_2' suffix) and long-read files are
    told apart by name. Records that an earlier batch has stored, such as a file that
    lands again under another name, are not added again. Returns the reads table as it
    stands after all available files."""
    stored = T.StructType(READS_SCHEMA.fields[:-1] + [T.StructField("batch", T.LongType()), T.StructField("run", T.StringType())])
    refused = T.StructType([T.StructField("file", T.StringType()), T.StructField("rec_no", T.LongType()), T.StructField("batch", T.LongType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = F.coalesce(valid_fastq("name_line", "seq", "sep_line", "qual"), F.lit(False))
        good = _first_landed(batch.filter(valid).withColumn("name", F.regexp_extract("file", r"([^/]*)$", 1)), ["name", "rec_no"])
        short = good.filter(F.col("name").rlike(r"_[12]\.fastq\.gz$"))
        long_ = good.filter(~F.col("name").rlike(r"_[12]\.fastq\.gz$"))
        cols = ["run", "mate", "read_ord", "read_id", "seq", "qual"]
        rows = rd.ingest_short_reads(short).select(*cols).unionByName(rd.ingest_long_reads(long_).select(*cols))
        bad = rd.quarantine(_first_landed(batch.filter(~valid), ["file", "rec_no"]))
        if _exists(spark, f"{out}/reads"):
            # Only the folders of this batch's runs are read.
            held = spark.read.schema(stored).parquet(f"{out}/reads").filter(F.col("batch") < batch_id)
            held = held.join(rows.select("run").distinct(), "run", "left_semi").select("run", "mate", "read_ord")
            rows = rows.join(held, ["run", "mate", "read_ord"], "left_anti").select(*cols)
        if _exists(spark, f"{out}/quarantine"):
            held = spark.read.schema(refused).parquet(f"{out}/quarantine").filter(F.col("batch") < batch_id)
            bad = bad.join(held, ["file", "rec_no"], "left_anti")
        # A run's reads come together, or each task would write a file for every run.
        _append(rows.hint("rebalance", "run").withColumn("batch", F.lit(batch_id).cast("long")), f"{out}/reads", ["batch", "run"])
        _append(bad.withColumn("batch", F.lit(batch_id).cast("long")), f"{out}/quarantine", ["batch"])

    query = (
        _landed(spark, RECORD_SCHEMA, landing)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_once(query)
    df = spark.read.schema(stored).parquet(f"{out}/reads")
    return df.select("run", "mate", "read_ord", "read_id", F.length("seq").alias("length"), "seq", "qual")


def _append(df: DataFrame, path: str, partition_by) -> None:
    """Write one micro-batch's partition; a replay of the batch replaces only it."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


SHEET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in cat.SHEET_COLUMNS]
    + [T.StructField("assembly_type", T.StringType()), T.StructField("batch", T.LongType())]
)


def stream_sheet_updates(spark: SparkSession, landing: str, stored_sheet_rows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the three sheets current while catalogue files arrive in ``landing``: each
    file becomes sheet rows on its own (filter, best run, collapse, names, classes) and
    only BioSamples absent from a sheet are appended. Stored rows (batch -1) win over
    every file, an earlier file over a later one; a replayed file adds nothing."""
    stored = cat.stored_sheets(stored_sheet_rows)
    empty_new = stored.limit(0).select("assembly_type", *cat.SHEET_COLUMNS)
    base = cat.merge_sample_sheet(stored, empty_new).select(*cat.SHEET_COLUMNS, "assembly_type")
    sheets = f"{out}/sheets"
    if not _exists(spark, sheets):
        _append(base.withColumn("batch", F.lit(-1).cast("long")), sheets, ["batch"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = cat.new_sheet_rows(cat.project_runinfo(batch, ["landed"]), ["landed"])
        key = ["assembly_type", "BioSample"]
        rest = [c for c in cat.SHEET_COLUMNS if c != "BioSample"]
        new = new.groupBy(*key).agg(F.min(F.struct("landed", *rest)).alias("first")).select(*key, *(f"first.{c}" for c in rest))
        # Rows held before this batch; a replay of the batch ignores its own earlier output.
        held = spark.read.schema(SHEET_SCHEMA).parquet(sheets).filter(F.col("batch") < batch_id).select("assembly_type", "BioSample")
        fresh = new.join(held, key, "left_anti")
        _append(fresh.withColumn("batch", F.lit(batch_id).cast("long")), sheets, ["batch"])

    query = (
        _landed(spark, catalogue_schema(), landing)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_once(query)
    return spark.read.schema(SHEET_SCHEMA).parquet(sheets).select(*cat.SHEET_COLUMNS, "assembly_type")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def catalogue_schema() -> T.StructType:
    text = [c for c in cat.RUNINFO_COLUMNS if c != "bases"]
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("bases", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in text]
    )
