import random

import pytest
from pyspark.sql import functions as F

from isoforge.functions.kmers import kmer_windows
from isoforge.operators import contigs as ct

K = 21
TO_RC = str.maketrans("ACGT", "TGCA")
SCHEMA = "library_ID string, sample string, assembler string, subset string, rec_no int, seq string, circular boolean"


def _rc(seq):
    return seq[::-1].translate(TO_RC)


def _kmers(seq, k=K):
    found = (seq[i : i + k] for i in range(len(seq) - k + 1))
    return {min(x, _rc(x)) for x in found if not x.strip("ACGT")}


@pytest.fixture(scope="module")
def texts():
    """Copies of one made-up genome that differ by a base, a cut, a strand or a turn."""
    rng = random.Random(5)
    genome, other = ("".join(rng.choice("ACGT") for _ in range(n)) for n in (3000, 700))
    changed = genome[:1200] + ("A" if genome[1200] != "A" else "C") + genome[1201:]
    linear = [genome, _rc(changed), genome[400:2500], other + genome[900:1500], other[:K], genome[:800] + "N" + genome[801:1600]]
    rings = [other, _rc(other[250:] + other[:250]), changed[1700:] + changed[:1700]]
    return [(s, False) for s in linear] + [(s, True) for s in rings]


@pytest.fixture(scope="module")
def contigs(spark, texts):
    rows = [("l", sample, f"a{i}", "01", 0, s, c) for sample in ("x", "y") for i, (s, c) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("task_bases", [1 << 21, 1000])
def test_distances_are_those_of_the_kmer_sets(contigs, texts, task_bases):
    sets = [_kmers(s) for s, _ in texts]
    got = ct.contig_distances(contigs, K, task_bases).collect()
    assert len(got) == 2 * len(texts) * (len(texts) - 1)
    for r in got:
        a, b = sets[int(r.a_assembler[1:])], sets[int(r.b_assembler[1:])]
        assert r.d_ab == pytest.approx(1 - len(a & b) / len(a))


def test_stretches_hold_little_more_than_their_sequences(contigs, texts):
    """As single k-mers, dozens of bytes would be shuffled for each base."""
    k = 51
    numbered = contigs.withColumn("cid", F.monotonically_increasing_id()).withColumns({"sid": F.lit(0).cast("long"), "slots": F.lit(40)})
    dealt = ct.deal_kmers(numbered, k).collect()
    assert sum(len(r.seq) for r in dealt) < 6 * 2 * sum(len(s) for s, _ in texts)
    slots = {}
    for r in dealt:
        for kmer in _kmers(r.seq, k):
            slots.setdefault(kmer, set()).add(r.slot)
    assert set(slots) == set().union(*(_kmers(s, k) for s, _ in texts))
    assert all(len(s) == 1 for s in slots.values()) and len({min(s) for s in slots.values()}) > 20


def test_every_tenth_window_is_the_same_as_in_all(spark):
    seqs = spark.createDataFrame([("a", "ACGTTGCANACCGTAGGCTTAACGGT"), ("b", "ACG"), ("c", None)], "id string, seq string")
    every = kmer_windows(seqs, ["id"], "seq", 5).filter("pos % 10 = 0").collect()
    assert sorted(kmer_windows(seqs, ["id"], "seq", 5, step=10).collect()) == sorted(every) != []
