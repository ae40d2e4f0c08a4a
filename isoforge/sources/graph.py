"""GFA 1 assembly graphs: segment, link and path rows per sample, and GFA export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isoforge.functions.columns import path_part
from isoforge.session import cut_lineage
from isoforge.sources.publish import publish_text

STEPS_TYPE = T.ArrayType(T.StructType([T.StructField("segment_id", T.LongType()), T.StructField("strand", T.StringType())]))


def ingest_graph(lines: DataFrame) -> DataFrame:
    """S, L and P lines as typed rows (other record types are skipped)."""
    f = F.split("line", "\t")
    field = lambda i: F.try_element_at(f, F.lit(i))
    rec = field(1)
    is_s, is_l, is_p = rec == "S", rec == "L", rec == "P"
    steps = F.transform(
        F.split(field(3), ","),
        lambda s: F.struct(
            F.regexp_extract(s, r"^(.*)[+-]\z", 1).cast("long").alias("segment_id"),
            F.regexp_extract(s, r"([+-])\z", 1).alias("strand"),
        ),
    )
    dp = F.regexp_extract("line", r"\tDP:f:([^\t]*)", 1)
    return lines.filter(rec.isin("S", "L", "P")).select(
        path_part("path", 1).alias("library_ID"),
        path_part("path", 3).alias("sample"),
        F.col("line_no").cast("int"),
        rec.alias("record"),
        F.when(is_s, field(2).cast("long")).alias("segment_id"),
        F.when(is_s, field(3)).alias("seq"),
        F.when(is_s & (dp != ""), dp.cast("double")).alias("depth"),
        F.when(is_l, field(2).cast("long")).alias("src"),
        F.when(is_l, field(3)).alias("src_strand"),
        F.when(is_l, field(4).cast("long")).alias("dst"),
        F.when(is_l, field(5)).alias("dst_strand"),
        F.when(is_l, F.regexp_extract(field(6), r"^([0-9]+)M", 1).cast("int")).alias("overlap"),
        F.when(is_p, field(2)).alias("path_name"),
        F.when(is_p, steps).cast(STEPS_TYPE).alias("steps"),
    )


def graph_lines(graph: DataFrame) -> DataFrame:
    """The GFA text line of every S, L and P row."""
    s = F.concat_ws("\t", F.lit("S"), F.col("segment_id").cast("string"), F.col("seq"), F.concat(F.lit("DP:f:"), F.col("depth").cast("string")))
    s_nodepth = F.concat_ws("\t", F.lit("S"), F.col("segment_id").cast("string"), F.col("seq"))
    l = F.concat_ws(
        "\t", F.lit("L"), F.col("src").cast("string"), F.col("src_strand"), F.col("dst").cast("string"), F.col("dst_strand"), F.concat(F.col("overlap").cast("string"), F.lit("M"))
    )
    p = F.concat_ws(
        "\t", F.lit("P"), F.col("path_name"), F.array_join(F.transform("steps", lambda e: F.concat(e["segment_id"].cast("string"), e["strand"])), ","), F.lit("*")
    )
    line = F.when(F.col("record") == "S", F.when(F.col("depth").isNotNull(), s).otherwise(s_nodepth)).when(F.col("record") == "L", l).otherwise(p)
    return graph.select("library_ID", "sample", "line_no", "record", line.alias("line"))


def export_graph(graph: DataFrame, out_dir: str) -> DataFrame:
    """Write one GFA file per sample, ``{library_ID}/{sample}.gfa``: the header, then S, L and
    P lines. Returns the lines."""
    lines = cut_lineage(graph_lines(graph))
    header = lines.select("library_ID", "sample").distinct().select(
        "library_ID", "sample", F.lit(-1).alias("line_no"), F.lit("H").alias("record"), F.lit("H\tVN:Z:1.0").alias("line")
    )
    order = F.array_position(F.array(*map(F.lit, "HSLP")), F.col("record"))
    rows = lines.unionByName(header).withColumn("_order", order)
    publish_text(rows, out_dir, F.concat("library_ID", F.lit("/"), "sample", F.lit(".gfa")), ["_order", "line_no"], "line")
    return lines
