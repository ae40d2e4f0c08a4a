import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from isoforge.session import run_dir
from isoforge.sources.publish import publish_text


def local(uri):
    return uri.removeprefix("file:")


def files_below(root):
    """Visible files with their text, unpacked."""
    found = {}
    for folder, _, names in os.walk(local(root)):
        for name in names:
            path = os.path.join(folder, name)
            if not name.startswith("."):
                with (gzip.open if name.endswith(".gz") else open)(path, "rt", newline="") as f:
                    found[os.path.relpath(path, local(root))] = f.read()
    return found


def test_every_output_is_one_file(spark):
    out = run_dir(spark, "out")
    names = ["a.txt", "b/c d.txt", "b/é+%41=1.txt"]
    rows = spark.range(3000).select(F.get(F.array(*map(F.lit, names)), (F.col("id") % 3).cast("int")).alias("path"), F.col("id").alias("n"), F.concat(F.lit("line "), "id").alias("value"))
    report = publish_text(rows.repartition(7), out, "path", ["n"])
    want = {name: "".join(f"line {i}\n" for i in range(k, 3000, 3)) for k, name in enumerate(names)}
    assert files_below(out) == want
    assert {r["path"]: r["size"] for r in report.collect()} == {n: os.path.getsize(f"{local(out)}/{n}") for n in names}
    publish_text(rows.filter("n < 3"), out, "path", ["n"])
    assert files_below(out) == {name: f"line {k}\n" for k, name in enumerate(names)}
    packed = run_dir(spark, "packed")
    publish_text(rows.repartition(7), packed, F.lit("all.gz"), ["n"], gzip=True)
    assert files_below(packed) == {"all.gz": "".join(f"line {i}\n" for i in range(3000))}


def test_paths_stay_in_their_folder(spark):
    rows = spark.createDataFrame([("../x", 1, "v")], "path string, n int, value string")
    with pytest.raises(Exception, match="leads out"):
        publish_text(rows, run_dir(spark, "out"), "path", ["n"])
    assert publish_text(rows.limit(0), run_dir(spark, "out"), "path", ["n"]).count() == 0


@pytest.fixture
def small_splits(spark):
    """Splits of a few hundred bytes, so that a small file is read by many tasks."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, "700")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def write(root, name, text):
    os.makedirs(os.path.dirname(f"{local(root)}/{name}"), exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(f"{local(root)}/{name}", "wt") as f:
        f.write(text)
