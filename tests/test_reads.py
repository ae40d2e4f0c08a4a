import math

import pytest
from pyspark.sql import Row

from isoforge.operators import longreads as lr
from isoforge.operators import reads as rd
from isoforge.plans import reads as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.ingest_short_reads, jobs.INGEST_SHORT_READS_SQL),
    (jobs.ingest_long_reads, jobs.INGEST_LONG_READS_SQL),
    (jobs.pair_mates, jobs.PAIR_MATES_SQL),
    (jobs.trim_poly_g, jobs.TRIM_POLY_G_SQL),
    (jobs.filter_short_reads, jobs.FILTER_SHORT_READS_SQL),
    (jobs.per_cycle_profile, jobs.PER_CYCLE_PROFILE_SQL),
    (jobs.duplication_rate, jobs.DUPLICATION_RATE_SQL),
    (jobs.count_kmers, jobs.COUNT_KMERS_SQL),
    (jobs.kmer_spectrum, jobs.KMER_SPECTRUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_debruijn_graph_matches_sql(spark, sf0001):
    assert_same(jobs.debruijn_graph(spark, sf0001), sf0001, jobs.DEBRUIJN_GRAPH_SQL)


def _revcomp(s):
    return s[::-1].translate(str.maketrans("ACGT", "TGCA"))


def _insert_size(a, b2, min_ov=30, max_diff=5, pct=20):
    """Brute force over every candidate insert size."""
    b = _revcomp(b2)
    l1, l2 = len(a), len(b)
    best = None
    for i in range(0, l1 + l2 + 1):
        lo, hi = max(0, i - l2), min(l1, i)
        ov = hi - lo
        if ov < min_ov:
            continue
        diff = sum(1 for j in range(lo, hi) if a[j] != b[j - (i - l2)] or a[j] == "N" or b[j - (i - l2)] == "N")
        if diff <= max_diff and diff * 100 <= ov * pct and (best is None or ov > best[0]):
            best = (ov, i)
    return None if best is None else best[1]


def test_trim_adapters_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    insert = "".join(rnd.choice("ACGT") for _ in range(400))
    rows = []
    for n, size in enumerate([60, 90, 120, 150, 180, 250, 400]):
        frag = insert[:size]
        r1 = frag[:100] if size >= 100 else frag + "AGATCGGAAGAGC"[: 100 - size] * 10
        r1 = r1[:100]
        r2 = _revcomp(frag)[:100]
        if size < 100:
            r2 = (_revcomp(frag) + "AGATCGGAAGAG" * 10)[:100]
        rows.append(Row(run="r", read_ord=n, seq1=r1, qual1="I" * len(r1), seq2=r2, qual2="I" * len(r2)))
    # Odd rows, made up for the test: an N-rich pair, a very short pair, unrelated mates.
    rows.append(Row(run="r", read_ord=90, seq1="N" * 50, qual1="#" * 50, seq2="N" * 50, qual2="#" * 50))
    rows.append(Row(run="r", read_ord=91, seq1="ACGT", qual1="IIII", seq2="ACGT", qual2="IIII"))
    rows.append(Row(run="r", read_ord=92, seq1="A" * 80, qual1="I" * 80, seq2="C" * 80, qual2="I" * 80))
    got = {r.read_ord: r for r in rd.trim_adapters(spark.createDataFrame(rows)).collect()}
    for r in rows:
        want = _insert_size(r.seq1, r.seq2)
        assert got[r.read_ord].insert_size == want, (r.read_ord, got[r.read_ord].insert_size, want)
        if want is not None and want < len(r.seq1):
            assert got[r.read_ord].seq1 == r.seq1[:want]


def _score(qual, window=250):
    acc = [1 - 10 ** (-(ord(c) - 33) / 10) for c in qual]
    mean = sum(acc) / len(acc)
    worst = mean if len(acc) < window else min(sum(acc[i : i + window]) / window for i in range(len(acc) - window + 1))
    return mean, worst, round(math.sqrt(mean * len(acc) / (len(acc) + 5000)) * (2 + min(worst / mean, 1)) / 3, 9)


def test_score_long_reads_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for n, length in enumerate([1, 249, 250, 251, 1200, 3000]):
        qual = "".join(chr(33 + rnd.randint(2, 40)) for _ in range(length))
        rows.append(Row(run="x", read_ord=n, seq="A" * length, qual=qual))
    got = {r.read_ord: r for r in lr.score_long_reads(spark.createDataFrame(rows)).collect()}
    for r in rows:
        mean, worst, score = _score(r.qual)
        g = got[r.read_ord]
        assert abs(g.mean_accuracy - mean) < 1e-12 and abs(g.worst_window - worst) < 1e-9
        assert abs(g.score - score) < 1e-9


def test_kmer_counts_ignore_strand(spark):
    seq = "ACGTTGCAAGGCTTAACGNNACGTAGCTAGCTAGGATCCA"
    fwd = spark.createDataFrame([Row(run="a", seq=seq)])
    rev = spark.createDataFrame([Row(run="a", seq=_revcomp(seq))])
    a = sorted(lr.count_kmers(fwd, 7).collect())
    b = sorted(lr.count_kmers(rev, 7).collect())
    assert a == b and len(a) > 0


def test_approx_genome_size_within_bounds(spark, sf001):
    exact = {r.run: r.genome_size for r in jobs.estimate_genome_size(spark, sf001).collect()}
    approx = {r.run: r.genome_size_est for r in jobs.approx_genome_size(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for run, e in exact.items():
        bound = 0.1 * e if e >= 1000 else 100
        assert abs(approx[run] - e) <= bound, (run, e, approx[run])


def test_approx_duplication_within_five_percent(spark, sf001):
    exact = {r.run: r.distinct_pairs for r in jobs.duplication_rate(spark, sf001).collect()}
    for r in jobs.approx_duplication_rate(spark, sf001).collect():
        assert abs(r.distinct_est - exact[r.run]) <= 0.05 * exact[r.run]


def test_route_pairs_accounts_for_every_pair(spark, sf001):
    pairs = duck(sf001, "WITH " + jobs._PAIRS_CTE + " SELECT count(*) AS n FROM pairs WHERE status = 'paired'")
    routed = jobs.route_pairs(spark, sf001)
    assert routed.count() == int(pairs.n[0])
    assert {r.route for r in routed.select("route").distinct().collect()} <= {"clean", "unpaired1", "unpaired2", "dropped"}


def test_export_reads_round_trip(spark, sf0001):
    back = jobs.export_reads(spark, sf0001)
    want = duck(
        sf0001,
        "WITH " + jobs._SHORT_READS_CTE + " SELECT 'reads/' || run || '_' || mate || '.fastq.gz' AS file, "
        "row_number() OVER (PARTITION BY run, mate ORDER BY read_ord) - 1 AS rec_no, '@' || read_id AS name_line, seq, '+' AS sep_line, qual FROM short_reads",
    )
    got = back.toPandas()
    key = lambda df: sorted(map(tuple, df[["file", "rec_no", "name_line", "seq", "sep_line", "qual"]].astype(str).values.tolist()))
    assert key(got) == key(want)


def test_scores_of_large_batches_take_bounded_memory():
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(4)
    quals = [rng.integers(33, 75, n, dtype=np.uint8).tobytes().decode() for n in [4000] * 3000 + [0, 7, 249, 250, 90_000]]
    tracemalloc.start()
    mean, worst, lengths = lr.accuracy_scores(pa.array(quals), 250)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    for i in (0, 2999, 3001, 3003, 3004):
        acc = 1 - 10.0 ** (-(np.frombuffer(quals[i].encode(), np.uint8) - 33.0) / 10)
        sums = np.convolve(acc, np.ones(250), "valid") / 250 if len(acc) >= 250 else acc.mean()
        assert lengths[i] == len(acc) and math.isclose(mean[i], acc.mean(), rel_tol=1e-9) and math.isclose(worst[i], np.min(sums), rel_tol=1e-9)
