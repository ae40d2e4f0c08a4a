"""Loading the cohort's stored tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Parquet carries its schema, and later selects and filters are pushed into the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
