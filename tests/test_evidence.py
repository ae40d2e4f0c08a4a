import random

import pytest
from isoforge.operators.contigs import rank_assemblers


def bases(rnd, n):
    return "".join(rnd.choice("ACGT") for _ in range(n))


def rc(s):
    return s[::-1].translate(str.maketrans("ACGT", "TGCA"))


def tiled(genome, circular, size=100, step=9):
    """Reads on both strands that cover a genome about eleven times."""
    whole = genome + genome[:size] if circular else genome
    reads = [whole[i : i + size] for i in range(0, len(whole) - size + 1, step)] + ([] if circular else [genome[-size:]] * 6 + [genome[:size]] * 6)
    return [rc(r) if i % 2 else r for i, r in enumerate(reads)]


def table_of_reads(spark, samples):
    rows = [("l", s, f"{s}{i}", read) for s, reads in samples.items() for i, read in enumerate(reads)]
    return spark.createDataFrame(rows, "library_ID string, sample string, read string, seq string")


def test_assemblers_are_ranked_by_replicons_recovered(spark):
    contig = "library_ID string, sample string, assembler string, subset string, rec_no int, cluster_id int"
    rows = [("l", "s", "a", "01", 0, 1), ("l", "s", "a", "01", 1, 2), ("l", "s", "a", "02", 0, 1), ("l", "s", "a", "02", 1, 1), ("l", "s", "b", "01", 0, 3), ("l", "t", "c", "01", 0, 1)]
    contigs = spark.createDataFrame(rows, contig)
    verdicts = spark.createDataFrame([("l", "s", 1, True), ("l", "s", 2, True), ("l", "s", 3, False), ("l", "t", 1, False)], "library_ID string, sample string, cluster_id int, qc_pass boolean")
    kept = contigs.filter("sample = 's' and cluster_id < 3")
    got = {tuple(r) for r in rank_assemblers(contigs, contigs.filter("assembler <> 'c'"), contigs.filter("assembler <> 'c'"), verdicts, kept).collect()}
    assert got == {("a", 2, 6, 4, 2, 0.5, 0), ("b", 1, 7, 2, 0, 0.0, 1), ("c", 0, 8, 0, 0, None, 0)}
