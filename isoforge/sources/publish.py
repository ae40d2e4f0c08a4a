"""Write text tables as exactly one file per output name.

Spark writes a file's lines as parts, by as many tasks as its size calls for. The parts are
then joined byte by byte, one task per output file, into a file of the wanted name; gzip
parts joined this way are a valid gzip file. A file appears under its name only once it is
whole, so a rerun or a task that ran twice replaces it whole.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoforge.session import run_dir

COPIED_BYTES = 8 << 20


def _join_parts(out_root: str, path: str, staged: str, parts: list[str]) -> int:
    """Write the bytes of ``parts``, found below ``staged``, to ``path`` below ``out_root``
    and return their number."""
    files, root = fs.FileSystem.from_uri(out_root)
    source, folder = fs.FileSystem.from_uri(staged)
    path = f"{root}/{path}"
    files.create_dir(posixpath.dirname(path))
    unfinished = f"{path}.{uuid.uuid4().hex}.unfinished"
    size = 0
    with files.open_output_stream(unfinished, compression=None) as out:
        for part in parts:
            with source.open_input_stream(f"{folder}/{part}", compression=None) as stream:
                while block := stream.read(COPIED_BYTES):
                    size += out.write(block)
    files.move(unfinished, path)
    return size


def publish_text(rows: DataFrame, out_root: str, path: str | Column, order: list[str], value: str | Column = "value", gzip: bool = False) -> DataFrame:
    """Write ``value`` of every row as a line of the file that ``path`` names below
    ``out_root``, in the order of the columns ``order``, all files gzipped if ``gzip``.
    Returns one row per written file: path and size in bytes.

    A path that leads out of ``out_root`` is an error, and rows with a null path or value are
    left out. Spark's own readers skip files and folders whose name starts with '_' or '.'.
    """
    spark = rows.sparkSession
    staged = run_dir(spark, "parts")
    path, value = (F.col(c) if isinstance(c, str) else c for c in (path, value))
    lines = rows.select(path.alias("_file"), value.alias("_line"), *(F.col(c).alias(f"_o{i}") for i, c in enumerate(order))).filter("_file is not null and _line is not null")
    keys = ["_file", *(f"_o{i}" for i in range(len(order)))]
    lines = lines.repartitionByRange(*keys).sortWithinPartitions(*keys).select("_file", "_line")
    lines.write.partitionBy("_file").text(staged, compression="gzip" if gzip else "none")
    # Only names are read here: the content column is not asked for.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(staged)
    name = F.url_decode(F.replace(F.regexp_extract("path", "/_file=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
    part = F.struct(F.regexp_extract("path", "/part-([0-9]+)-[^/]*$", 1).cast("long").alias("number"), F.substring_index("path", f"{posixpath.basename(staged)}/", -1).alias("part"))
    files = found.groupBy(name.alias("path")).agg(F.sort_array(F.collect_list(part))["part"].alias("parts"))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                if posixpath.isabs(path) or posixpath.normpath(path).startswith(".."):
                    raise ValueError(f"{path} leads out of the output folder")
            sizes = [_join_parts(out_root, path, staged, list(parts)) for path, parts in zip(frame["path"], frame["parts"], strict=True)]
            yield pd.DataFrame({"path": frame["path"], "size": sizes})

    # A fixed number of partitions, so that these few small rows are not merged into one task.
    tasks = 2 * spark.sparkContext.defaultParallelism
    report = run_dir(spark, "published")
    files.repartition(tasks).mapInPandas(join, "path string, size long").write.parquet(report)
    return spark.read.schema("path string, size long").parquet(report)
