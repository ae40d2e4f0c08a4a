"""Short-read placement on draft contigs: seeds in common, then gapped extension.

Reads and contigs are cut into canonical 19-base seeds (packed words); of a read, every
fourth seed takes part, so any stretch of 22 equal bases is found. The places where a
read's seeds lie on a contig give diagonals; those close enough to belong to one gapped
placement are one candidate. Each candidate is aligned over the whole read inside a narrow
band and kept when it has at most ``max_edits`` edits, so every placement of a read in a
repeat is reported. Contigs are cut into overlapping tiles first, so that an alignment
reads a tile near the placement instead of a whole chromosome. Circular contigs run on
across their end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from isoforge.functions.banded import align_batch
from isoforge.functions.kmers import kmer_windows, word_columns
from isoforge.session import spread

TILE = 4096
# Of a read's seeds, one in so many takes part.
SEED_STEP = 4
CIGAR_TYPE = T.ArrayType(T.StructType([T.StructField("len", T.IntegerType()), T.StructField("op", T.StringType())]))


def tile_contigs(contigs: DataFrame, key: list[str], overlap: int, tile: int = TILE) -> DataFrame:
    """Cut each contig into tiles of ``tile`` bases that overlap by ``overlap``: rows of
    (key, contig_id, tile_no, tile_seq, contig_length). Where a column ``circular`` is true,
    the last tiles run on into the contig's start."""
    fields = [contigs.schema[c] for c in key + ["contig_id"]]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField("tile_no", T.LongType()), T.StructField("tile_seq", T.StringType()), T.StructField("contig_length", T.LongType())]
    )
    circular = F.coalesce("circular", F.lit(False)) if "circular" in contigs.columns else F.lit(False)

    def kernel(batches):
        for rb in batches:
            rows, numbers, texts, lengths = [], [], [], []
            for i, (s, around) in enumerate(zip(rb.column("seq").to_pylist(), rb.column("circular").to_pylist(), strict=True)):
                s = s or ""
                n = max(1, (len(s) + tile - 1) // tile)
                whole = s + (s * (overlap // len(s) + 1))[:overlap] if around and s else s
                rows += [i] * n
                numbers += range(n)
                texts += [whole[t * tile : (t + 1) * tile + overlap] for t in range(n)]
                lengths += [len(s)] * n
            keys = [rb.column(c).take(pa.array(rows, pa.int64())) for c in [*key, "contig_id"]]
            columns = [*keys, pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return contigs.select(*key, "contig_id", "seq", circular.alias("circular")).mapInArrow(kernel, schema)


def diagonal_groups(diagonals: str, reach: int) -> Column:
    """Split a sorted array of diagonals into (first, last) groups no wider than ``reach``."""

    def add(groups: Column, d: Column) -> Column:
        last = F.try_element_at(groups, F.lit(-1))
        own = F.array(F.struct(d.alias("first"), d.alias("last")))
        wider = F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(F.struct(last["first"].alias("first"), d.alias("last"))))
        return F.when((F.size(groups) > 0) & (d - last["first"] <= reach), wider).otherwise(F.concat(groups, own))

    return F.aggregate(diagonals, F.array().cast("array<struct<first: bigint, last: bigint>>"), add)


def align_reads(reads: DataFrame, contigs: DataFrame, k: int = 19, max_edits: int = 10) -> DataFrame:
    """Every placement of each read (library_ID, sample, read_id, mate, seq, qual) on its
    sample's contigs (library_ID, sample, contig_id, seq and, if known, circular) with at
    most ``max_edits`` edits: contig, 0-based position, strand, CIGAR and edit count.

    Bases beyond the end of a linear contig are clipped and count as edits. On a circular
    contig a placement may begin before its end and go on at its start. Of overlapping ways
    to place a read at nearly the same position, the one with the fewest edits is reported.
    """
    key, read = ["library_ID", "sample"], ["library_ID", "sample", "read_id", "mate"]
    words = word_columns(k)
    around = F.coalesce("circular", F.lit(False)) if "circular" in contigs.columns else F.lit(False)
    contigs = contigs.select(*key, "contig_id", "seq", around.alias("circular"))
    # Seeds of a circle start at each of its bases, the last ones ending at its start.
    closed = F.when(F.col("circular"), F.concat("seq", F.substring("seq", 1, k - 1))).otherwise(F.col("seq"))
    index = kmer_windows(contigs.select(*key, "contig_id", closed.alias("seq")), [*key, "contig_id"], "seq", k)
    index = index.select(*key, *words, "contig_id", F.col("pos").alias("cpos"), F.col("forward").alias("cfwd"))
    reads = reads.withColumn("_len", F.length("seq"))
    seeds = kmer_windows(spread(reads.select(*read, "_len", "seq")), [*read, "_len"], "seq", k).filter(F.col("pos") % SEED_STEP == 0)
    same = F.col("forward") == F.col("cfwd")
    diagonal = F.col("cpos") - F.when(same, F.col("pos")).otherwise(F.col("_len") - F.col("pos") - k)
    # Spark takes the index for as small as the contigs, so it must be told not to broadcast it.
    hits = seeds.join(index.hint("merge"), [*key, *words]).select(*read, "contig_id", F.when(same, "+").otherwise("-").alias("strand"), diagonal.alias("diagonal"))
    lengths = contigs.select(*key, "contig_id", "circular", F.length("seq").cast("long").alias("contig_length"))
    hits = hits.join(lengths, [*key, "contig_id"])
    # A placement over the origin has diagonals before the start or near the end: one of the two.
    hits = hits.withColumn("diagonal", F.when(F.col("circular"), F.pmod("diagonal", "contig_length")).otherwise(F.col("diagonal")))
    placed = hits.repartition(*read).groupBy(*read, "contig_id", "strand", "circular", "contig_length").agg(F.sort_array(F.collect_set("diagonal")).alias("_diagonals"))
    groups = placed.select("*", F.explode(diagonal_groups("_diagonals", max_edits)).alias("_group")).drop("_diagonals").join(reads, read)
    longest = int(reads.agg(F.max("_len")).first()[0] or 0)
    begin = F.col("_group.first") - max_edits
    groups = groups.withColumn("_begin", F.when(F.col("circular"), F.pmod(begin, F.col("contig_length"))).otherwise(begin))
    groups = groups.withColumn("tile_no", F.floor(F.greatest("_begin", F.lit(0)) / TILE))
    tiles = tile_contigs(contigs, key, overlap=longest + 3 * max_edits + 1).drop("contig_length")
    offset = F.greatest("_begin", F.lit(0)) - F.col("tile_no") * TILE
    oriented = F.when(F.col("strand") == "+", F.col("seq")).otherwise(F.reverse(F.translate("seq", "ACGT", "TGCA")))
    candidates = groups.join(tiles, [*key, "contig_id", "tile_no"]).select(
        *read,
        "contig_id",
        "strand",
        "circular",
        "contig_length",
        "_begin",
        (F.col("_group.last") - F.col("_group.first")).cast("int").alias("_spread"),
        oriented.alias("seq"),
        F.when(F.col("strand") == "+", F.col("qual")).otherwise(F.reverse("qual")).alias("qual"),
        F.substring(F.col("tile_seq"), (offset + 1).cast("int"), F.col("_len") + 3 * max_edits + 1).alias("_window"),
    )
    schema = T.StructType([*candidates.schema.fields, T.StructField("_start", T.LongType()), T.StructField("nm", T.IntegerType())]).add("cigar", CIGAR_TYPE)

    def kernel(batches):
        for rb in batches:
            shifts = np.maximum(-rb.column("_begin").to_numpy(), 0)
            starts, edits, cigars = align_batch(rb.column("seq"), rb.column("_window"), shifts, rb.column("_spread").to_numpy(), max_edits)
            cigar = pa.array(cigars, pa.list_(pa.struct([("len", pa.int32()), ("op", pa.string())])))
            columns = [*rb.columns, pa.array(starts, pa.int64()), pa.array(edits, pa.int32()), cigar]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    found = candidates.mapInArrow(kernel, schema).filter(F.col("nm") <= max_edits)
    start = F.col("_begin") + F.col("_start")
    found = found.withColumn("pos", F.when(F.col("circular"), F.pmod(start, F.col("contig_length"))).otherwise(start))
    # Neighbouring groups of diagonals may lead to one placement, or to a worse copy of it.
    near = Window.partitionBy(*read, "contig_id", "strand").orderBy("pos", "nm")
    before, after = F.lag(F.struct("pos", "nm")).over(near), F.lead(F.struct("pos", "nm")).over(near)
    worse = ((F.col("pos") - F.col("_before.pos") <= max_edits) & (F.col("_before.nm") <= F.col("nm"))) | (
        (F.col("_after.pos") - F.col("pos") <= max_edits) & (F.col("_after.nm") < F.col("nm"))
    )
    found = found.withColumns({"_before": before, "_after": after}).filter(~F.coalesce(worse, F.lit(False)))
    return found.select(*read, "contig_id", "pos", "strand", "cigar", "nm", "seq", "qual")
