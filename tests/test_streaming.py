import os
import time

import pandas as pd

from isoforge.streaming import ingest


def _land(folder, name, file, seqs, days_old=0):
    """One landed Parquet file of FASTQ records made up for the test."""
    rows = pd.DataFrame(
        {"file": file, "rec_no": range(len(seqs)), "name_line": [f"@r{i}" for i in range(len(seqs))], "seq": seqs, "sep_line": "+", "qual": ["I" * len(s) for s in seqs]}
    )
    path = folder / name
    rows.to_parquet(path)
    then = time.time() - days_old * 86400
    os.utime(path, (then, then))


def test_late_files_count_and_repeated_ones_add_nothing(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def reads():
        table = ingest.stream_read_ingest(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return sorted((r.run, r.mate, r.read_ord, r.seq) for r in table.collect())

    _land(landing, "a.parquet", "reads/R1_1.fastq.gz", ["ACGT", "GGCC", "AC-T"])
    first = [("R1", 1, 0, "ACGT"), ("R1", 1, 1, "GGCC")]
    assert reads() == first
    _land(landing, "b.parquet", "reads/R1_1.fastq.gz", ["ACGT", "GGCC", "AC-T"])
    _land(landing, "c.parquet", "reads/R2.fastq.gz", ["TTTT"], days_old=30)
    assert reads() == [*first, ("R2", 0, 0, "TTTT")]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1


def test_files_that_wait_together_count_as_if_one_by_one(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = [f.name for f in ingest.catalogue_schema()]

    def catalogue(name, runs, days_old):
        """One landed catalogue file of (run, sample, bases) made up for the test."""
        known = {"LibraryStrategy": "WGS", "LibrarySource": "GENOMIC", "LibraryLayout": "SINGLE", "BioProject": "P", "SampleName": "s", "ReleaseDate": "2020-01-01 00:00:00"}
        rows = [{**dict.fromkeys(names), **known, "source_file": name, "line_no": i, "Run": r, "BioSample": b, "bases": n} for i, (r, b, n) in enumerate(runs)]
        spark.createDataFrame(rows, ingest.catalogue_schema()).toPandas().to_parquet(landing / name)
        then = time.time() - days_old * 86400
        os.utime(landing / name, (then, then))

    catalogue("z.parquet", [("R1", "A", 10), ("R2", "A", 20)], 3)
    catalogue("a.parquet", [("R3", "A", 99), ("R4", "B", 5)], 2)
    catalogue("b.parquet", [("R5", "B", 50), ("R6", "C", 1)], 1)
    stored = spark.createDataFrame([], "path string, line_no long, " + ", ".join(f"{c} string" for c in ingest.cat.SHEET_COLUMNS))
    for _ in range(2):
        sheets = ingest.stream_sheet_updates(spark, str(landing), stored, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert sorted((r.BioSample, r.long_filename) for r in sheets.collect()) == [("A", "R2.fastq.gz"), ("B", "R4.fastq.gz"), ("C", "R6.fastq.gz")]
    # Three files took one batch.
    assert len([f for f in os.listdir(tmp_path / "checkpoint/commits") if f.isdigit()]) == 1


def test_records_that_land_twice_in_one_batch_are_added_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(landing, "b.parquet", "reads/R1_1.fastq.gz", ["ACGT", "GGCC", "AC-T"], days_old=2)
    _land(landing, "a.parquet", "again/R1_1.fastq.gz", ["TTTT", "TTTT", "AC-T", "CCCC"], days_old=1)
    table = ingest.stream_read_ingest(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.read_ord, r.seq) for r in table.collect()) == [(0, "ACGT"), (1, "GGCC"), (3, "CCCC")]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2
    assert len([f for f in os.listdir(tmp_path / "checkpoint/commits") if f.isdigit()]) == 1
