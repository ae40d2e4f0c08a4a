"""Rank and running totals within groups, without sorting a whole group in one task.

A window function partitioned by group sorts each group in a single task, so one run
holding a third of all reads would be ranked by one core. Here the rows are range-
partitioned on (group, order) instead, which splits a large group over many tasks; each
task numbers its slice in one pass, and a small table of per-(task, group) totals gives
every slice its offset within the group.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from isoforge.session import cut_lineage

# Marks that no group has been seen yet in a task (a group key may itself be null).
_START = object()


def rank_in_groups(df: DataFrame, group_cols: list[str], order: list[Column], value: str | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position of the row in its group under ``order``) and, when
    ``value`` is given, ``_before`` (sum of ``value`` over the rows ranked before it).
    ``order`` must be a total order within each group."""
    parts = df.repartitionByRange(*[F.col(g) for g in group_cols], *order).sortWithinPartitions(*[F.col(g) for g in group_cols], *order)
    schema = T.StructType(
        df.schema.fields
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_lrank", T.LongType()), T.StructField("_lbefore", T.LongType())]
    )

    def kernel(frames):
        pid = TaskContext.get().partitionId()
        last_key, count, total = _START, 0, 0
        for pdf in frames:
            if pdf.empty:
                continue
            if len(group_cols) == 1:
                keys = pdf[group_cols[0]].astype(object).to_numpy()
            else:
                keys = pdf[group_cols].astype(str).agg("\x00".join, axis=1).to_numpy()
            vals = pdf[value].fillna(0).to_numpy(dtype=np.int64) if value else np.zeros(len(pdf), dtype=np.int64)
            starts = np.ones(len(pdf), dtype=bool)
            starts[1:] = keys[1:] != keys[:-1]
            seg = np.cumsum(starts) - 1
            first = np.nonzero(starts)[0]
            idx = np.arange(len(pdf)) - first[seg]
            csum = np.cumsum(vals)
            base = np.concatenate([[0], csum])[first][seg]
            before = csum - vals - base
            if last_key is not _START and keys[0] == last_key:
                # The batch continues the previous batch's group.
                cont = seg == 0
                idx = np.where(cont, idx + count, idx)
                before = np.where(cont, before + total, before)
            out = pdf.copy()
            out["_pid"] = pid
            out["_lrank"] = idx.astype(np.int64)
            out["_lbefore"] = before.astype(np.int64)
            count = int(idx[-1]) + 1
            total = int(before[-1] + vals[-1])
            last_key = keys[-1]
            yield out

    local = cut_lineage(parts.mapInPandas(kernel, schema))
    totals = local.groupBy("_pid", *group_cols).agg(F.count("*").alias("_n"), F.sum(F.col(value) if value else F.lit(0)).alias("_v"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *group_cols,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_v").over(earlier), F.lit(0)).alias("_off_v"),
    )
    o = offsets.select(F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_o_{g}") for g in group_cols], "_off_n", "_off_v")
    cond = [local["_pid"] == o["_opid"]] + [local[g].eqNullSafe(o[f"_o_{g}"]) for g in group_cols]
    out = local.join(o, cond).drop("_opid", *[f"_o_{g}" for g in group_cols])
    out = out.withColumn("_rank", F.col("_lrank") + F.col("_off_n"))
    if value:
        out = out.withColumn("_before", (F.col("_lbefore") + F.col("_off_v")).cast("long"))
    return out.drop("_pid", "_lrank", "_lbefore", "_off_n", "_off_v")
