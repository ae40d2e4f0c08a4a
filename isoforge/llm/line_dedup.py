"""Repeated lines: levelled sorted runs of line hashes, merged with each new batch.

Documents come in batches of ascending ids. The runs hold the hash of every line seen in
earlier batches, bucketed and sorted by hash, so that a batch is merged with them without
shuffling them again. A batch anti-joins the runs to find its new lines, which become one
more run on the lowest level; when a level holds ``fan_out`` runs, they are compacted into
one run on the next level, so a line is rewritten only a logarithmic number of times.

All steps are DataFrame operations: hashes are aggregated on the map side, and a line
found in a third of all documents meets its verdict in joins that can be split.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoforge.llm.store import settle
from isoforge.session import run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


class LineRuns:
    """Sorted runs of line hashes on levels; ``fan_out`` runs of a level merge into one."""

    def __init__(self, spark: SparkSession, fan_out: int):
        self.spark, self.fan_out = spark, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        rows = keys.repartition(self.buckets, "h1").sortWithinPartitions("h1", "h2")
        rows.write.bucketBy(self.buckets, "h1").sortBy("h1", "h2").option("path", run_dir(self.spark, "line-run")).saveAsTable(name)
        return name

    def add(self, keys: DataFrame) -> None:
        """Add the keys of a batch, none of which the runs hold yet, and compact full levels."""
        run, level = self._write(keys), 0
        while True:
            if len(self.levels) == level:
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_out:
                return
            merged = self.levels[level]
            run = self._write(reduce(DataFrame.unionByName, map(self.spark.table, merged)))
            self._forget(merged)
            self.levels[level] = []
            level += 1

    def without_known(self, keys: DataFrame) -> DataFrame:
        """The keys that no run holds."""
        for run in (name for level in self.levels for name in level):
            keys = keys.join(self.spark.table(run), ["h1", "h2"], "left_anti")
        return keys

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Take the runs out of the catalogue."""
        self._forget([name for level in self.levels for name in level])
        self.levels = []


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 6, fan_out: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop: (id, text_hash, line), where ``line`` counts from 0.

    A line is dropped if its key has ``min_chars`` code points or more and a document with
    a smaller id holds the same key. Rows without an id come after all others and don't
    drop each other's lines; neither do rows with the same id.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), text.alias("text"))
    cuts = sorted(set(rows.filter(F.col("id") < LAST_ID).approxQuantile("id", [i / batches for i in range(1, batches)], 0.01))) if batches > 1 else []
    batch = reduce(lambda n, cut: n + (F.col("id") > F.lit(int(cut))).cast("int"), cuts, F.lit(0))
    split = rows.select("id", F.xxhash64("text").alias("text_hash"), batch.alias("batch"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    keyed = split.withColumn("content", line_key(F.col("content"))).filter(F.length("content") >= min_chars)
    hashes = [F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2")]
    path = run_dir(spark, "lines")
    keyed.select("id", "text_hash", "line", *hashes, "batch").write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("id long, text_hash long, line int, h1 long, h2 long, batch int").parquet(path)

    runs = LineRuns(spark, fan_out)
    dropped = []
    for number in range(len(cuts) + 1):
        own = lines.filter(F.col("batch") == number).drop("batch")
        keys = settle(own.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")), "line_keys")
        new = settle(runs.without_known(keys), "new_lines")
        # A known key belongs to an earlier batch: all its lines here go.
        known = keys.join(new.select("h1", "h2"), ["h1", "h2"], "left_anti").select("h1", "h2", F.lit(None).cast("long").alias("owner"))
        shared = new.filter(F.col("last") > F.col("first")).select("h1", "h2", F.col("first").alias("owner"))
        gone = own.join(known.unionByName(shared), ["h1", "h2"]).filter(F.col("owner").isNull() | (F.col("id") > F.col("owner")))
        dropped.append(settle(gone.select("id", "text_hash", "line"), "dropped_lines"))
        if number < len(cuts):
            runs.add(new.select("h1", "h2"))
    runs.close()
    return reduce(DataFrame.unionByName, dropped)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 6, fan_out: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_lines (before dropping), n_dropped, kept_text.

    Texts are split at line feeds; a null or empty text is one empty line. Of a repeated
    line, the document with the smallest id keeps all its copies. An empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    marks = (
        repeated_lines(docs, min_chars, batches, fan_out, id_col, text_col)
        .groupBy(F.col("id").alias("_of"), F.col("text_hash").alias("_text_hash"))
        .agg(F.sort_array(F.collect_set("line")).alias("_gone"))
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("_of"), text.alias("_text"), F.xxhash64(text).alias("_text_hash"))
    marked = rows.join(marks, ["_of", "_text_hash"], "left").withColumn("_lines", F.split("_text", "\n", -1))
    # What stays are the stretches between dropped lines; null stands for an empty stretch.
    starts = F.concat(F.array(F.lit(0)), F.transform("_gone", lambda at: at + 1))
    ends = F.concat("_gone", F.array(F.size("_lines")))
    stretch = F.zip_with(starts, ends, lambda a, b: F.when(b > a, F.array_join(F.slice("_lines", a + 1, b - a), "\n")))
    return marked.select(
        F.col("_id").alias(id_col),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(F.array_join(stretch, "\n")).alias("kept_text"),
    )
