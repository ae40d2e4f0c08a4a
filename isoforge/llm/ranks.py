"""Rank rows within groups when one group may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isoforge.llm.store import settle


def rank_within(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``: the row's 0-based place in its ``group`` under ``order``.

    Rows are range-partitioned on group and order, so a large group spreads over many
    partitions. Each partition ranks its own slice of a group, and the sizes of the slices
    before it give the offset. Ties are ranked in any order; nulls come first.
    """
    slices = settle(df.repartitionByRange(group, *order).withColumn("_slice", F.spark_partition_id()), "ranks")
    sizes = slices.groupBy(group, "_slice").count()
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_slice").alias("_of"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    ranked = slices.withColumn("_place", place)
    return (
        ranked.join(offsets, ranked[group].eqNullSafe(offsets["_group"]) & (ranked["_slice"] == offsets["_of"]))
        .withColumn("rank", F.col("_place") + F.col("_before"))
        .drop("_slice", "_group", "_of", "_before", "_place")
    )
