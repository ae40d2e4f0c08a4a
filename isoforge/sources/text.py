"""Line-oriented text import: line numbers per file and CSV bound by column name.

Spark's text and CSV sources carry no row index, so line numbers come from the scan:
each file split is read in order by one task, so within a split the position is the
distance from the split's first ``monotonically_increasing_id``; the splits of one file
are then offset by the line counts of the splits before them. Only one small row per
split is aggregated; the lines themselves never leave their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_lines(spark: SparkSession, paths, **options) -> DataFrame:
    """Text lines with ``file`` (full path) and ``line_no`` (0-based line in that file)."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.options(**options).text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_blk"),
    )
    return number_lines(raw, "file", "_blk")


def number_lines(df: DataFrame, file_col: str, block_col: str) -> DataFrame:
    """Add ``line_no``: the row's position within its file, in scan order."""
    tagged = df.withColumn("_mono", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, block_col).agg(F.min("_mono").alias("_m0"), F.count("*").alias("_n"))
    before = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(splits.select(file_col, block_col, "_m0", "_off"), [file_col, block_col])
    return out.withColumn("line_no", (F.col("_off") + F.col("_mono") - F.col("_m0")).cast("long")).drop(
        "_mono", "_m0", "_off", block_col
    )


def read_csv_by_name(spark: SparkSession, paths, columns, required=None) -> DataFrame:
    """Read CSV files whose first line is a header, binding every column by its name.

    Files may order their columns differently; a column absent from a file is null
    there, unless it is ``required``, which is an error. Returns the columns as strings
    (an empty field is null) with ``file`` and ``line_no`` (0-based data line).
    """
    lines = read_lines(spark, paths)
    # A header has at most one column more than it has commas.
    width = F.max(F.length("line") - F.length(F.replace("line", F.lit(","), F.lit(""))))
    max_fields = 1 + (lines.filter(F.col("line_no") == 0).agg(width).first()[0] or 0)
    generic = ", ".join(f"_c{i} STRING" for i in range(max_fields))
    parsed = lines.withColumn("_f", F.from_csv("line", generic))
    fields = F.array(*[F.col("_f")[f"_c{i}"] for i in range(max_fields)])
    parsed = parsed.withColumn("_fields", fields)
    headers = parsed.filter(F.col("line_no") == 0).select(
        "file", *[F.array_position(F.col("_fields"), c).cast("int").alias(f"_idx_{i}") for i, c in enumerate(columns)]
    )
    required = list(required or [])
    if required:
        checks = [F.max(F.col(f"_idx_{columns.index(c)}") == 0).alias(c) for c in required]
        missing = headers.agg(*checks).first()
        bad = [c for c in required if missing is not None and missing[c]]
        if bad:
            raise ValueError(f"CSV file(s) lack required column(s): {', '.join(bad)}")
    # One header row per file: a small side that adaptive execution broadcasts.
    body = parsed.filter(F.col("line_no") > 0).join(headers, "file")
    out = [
        F.when(F.col(f"_idx_{i}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_idx_{i}"))).alias(c)
        for i, c in enumerate(columns)
    ]
    return body.select("file", (F.col("line_no") - 1).alias("line_no"), *out)
