from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isoforge.functions.ordered import rank_in_groups


def test_rank_matches_window_with_a_hot_group(spark):
    # One group holds most rows, so range partitioning splits it over several tasks.
    rows = [("hot", i, (i * 7919) % 1000, i % 13) for i in range(6000)] + [(f"g{j}", i, i % 5, 1) for j in range(20) for i in range(30)]
    rows += [(None, i, i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "grp string, id long, score long, v long")
    got = rank_in_groups(df, ["grp"], [F.col("score").desc(), F.col("id").asc()], value="v")
    w = Window.partitionBy("grp").orderBy(F.col("score").desc(), F.col("id"))
    want = df.withColumn("_rank", F.row_number().over(w) - 1).withColumn(
        "_before", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    key = lambda d: sorted(d.select("grp", "id", "_rank", "_before").collect(), key=lambda r: (str(r.grp), r.id))
    assert key(got) == key(want)


def test_rank_goes_on_over_the_batches_of_a_task(spark):
    # Tasks get their rows in batches; here a group fills several, and another begins within one.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(1000).select((F.col("id") >= 750).cast("int").alias("grp"), "id", F.lit(2).cast("long").alias("v")).coalesce(1)
        got = rank_in_groups(df, ["grp"], [F.col("id").asc()], value="v").select("id", "_rank", "_before").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [(i, i % 750, 2 * (i % 750)) for i in range(1000)]
    assert sorted(map(tuple, got)) == want
