import pandas as pd
import pytest
from pyspark.sql import Row

from isoforge.operators import contigs as ct
from isoforge.plans import contigs as jobs
from isoforge.plans import polish as pjobs
from tests.oracle import assert_same

CASES = [
    (jobs.consensus_stats, jobs.CONSENSUS_STATS_SQL),
    (jobs.export_contigs, jobs.EXPORT_CONTIGS_SQL),
    (jobs.write_results, jobs.WRITE_RESULTS_SQL),
    (pjobs.build_seed_index, pjobs.BUILD_SEED_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _trimmed(seq, k=51):
    for m in range(len(seq) // 2, k - 1, -1):
        if seq[-m:] == seq[:m]:
            return m
    return 0


def test_trim_overlaps_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    core = "".join(rnd.choice("ACGT") for _ in range(300))
    seqs = [core, core + core[:60], core + core[:51], core + core[:50], core[:120] * 2, "ACGT" * 40]
    rows = [Row(library_ID="l", sample="s", assembler="a", subset="01", rec_no=i, seq=s, length=len(s)) for i, s in enumerate(seqs)]
    got = {r.rec_no: r for r in ct.trim_overlaps(spark.createDataFrame(rows)).collect()}
    for i, s in enumerate(seqs):
        m = _trimmed(s)
        assert got[i].trimmed == m and got[i].seq == s[: len(s) - m]


def test_upgma_merges_close_contigs_and_numbers_by_length(spark):
    members = pd.DataFrame(
        {"library_ID": ["l"] * 4, "sample": ["s"] * 4, "assembler": ["a", "b", "c", "d"], "subset": ["01"] * 4, "rec_no": [0] * 4, "length": [100, 101, 5000, 5002]}
    )
    names = list(zip(members.assembler, members.subset, members.rec_no))
    close = {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}
    rows = []
    for x in names:
        for y in names:
            if x != y:
                rows.append((*x, *y, 0.05 if (x[0], y[0]) in close else 0.9))
    pairs = pd.DataFrame(rows, columns=["a_assembler", "a_subset", "a_rec_no", "b_assembler", "b_subset", "b_rec_no", "distance"])
    out = ct.cluster_contigs(spark.createDataFrame(members), spark.createDataFrame(pairs.assign(library_ID="l", sample="s")), 0.2).collect()
    assert {r["assembler"]: r["cluster_id"] for r in out} == {"c": 1, "d": 1, "a": 2, "b": 2}


def test_groups_hold_all_that_are_linked_through_others(spark):
    members = spark.createDataFrame([("l", "s", n, "01", 0, 10) for n in "abcdefgh"], "library_ID string, sample string, assembler string, subset string, rec_no int, length int")
    links = [("l", "s", a, "01", 0, b, "01", 0, d) for a, b, d in [("a", "h", 0.1), ("h", "c", 0.1), ("c", "f", 0.1), ("d", "e", 0.1), ("e", "f", 0.2)]]
    pairs = spark.createDataFrame(links, "library_ID string, sample string, a_assembler string, a_subset string, a_rec_no int, b_assembler string, b_subset string, b_rec_no int, distance double")
    groups = {}
    for r in ct.close_groups(members, pairs, 0.2).collect():
        groups.setdefault(r["group"], set()).add(r["assembler"])
    assert sorted("".join(sorted(g)) for g in groups.values()) == ["acfh", "b", "de", "g"]


def test_contig_distance_is_zero_to_itself_reverse_complement(spark):
    import random

    rnd = random.Random(1)
    s = "".join(rnd.choice("ACGT") for _ in range(500))
    rc = s[::-1].translate(str.maketrans("ACGT", "TGCA"))
    rows = [
        Row(library_ID="l", sample="s", assembler="a", subset="01", rec_no=0, seq=s),
        Row(library_ID="l", sample="s", assembler="b", subset="01", rec_no=0, seq=rc),
        Row(library_ID="l", sample="s", assembler="c", subset="01", rec_no=0, seq="".join(rnd.choice("ACGT") for _ in range(500))),
    ]
    d = {(r.a_assembler, r.b_assembler): r.distance for r in ct.contig_distances(spark.createDataFrame(rows)).collect()}
    assert d[("a", "b")] == 0.0 and d[("a", "c")] > 0.9 and len(d) == 6


def test_graph_spells_contigs_of_low_depth_and_odd_length(spark, tmp_path):
    import random

    rnd = random.Random(5)
    seq = "".join(rnd.choice("ACGT") for _ in range(90))
    # Made up for the test: the second contig is far shallower than the first, the other file has a short copy.
    seqs = {("a", 0): seq, ("a", 1): "".join(rnd.choice("ACGT") for _ in range(70)), ("b", 0): seq[20:80]}
    depths = {("a", 0): 100, ("a", 1): 1, ("b", 0): 50}
    rows = [
        Row(path=f"results/l/hybrid_assembly/s/{a}_01.fasta", rec_no=n, header=f">{n + 1} depth={depths[a, n]}x circular=False", seq=text)
        for (a, n), text in seqs.items()
    ]
    spark.createDataFrame(rows, "path string, rec_no int, header string, seq string").write.parquet(f"{tmp_path}/candidate_contigs.parquet")
    steps = {}
    for r in jobs.compress_assemblies(spark, str(tmp_path)).collect():
        steps.setdefault((r.assembler, r.rec_no), []).append((r.step, r.length))
    # Unitigs along a path overlap by 51 bases.
    assert {c: sum(n for _, n in own) - 51 * (len(own) - 1) for c, own in steps.items()} == {c: len(text) for c, text in seqs.items()}


def test_hybrid_assembly_starts_from_built_and_imported_contigs(spark, monkeypatch):
    class Stop(Exception):
        pass

    def settled(contigs):
        raise Stop({(r["sample"], r.assembler) for r in contigs.collect()})

    # Made up for the test: the first sample has no imported contigs.
    names = "library_ID string, sample string, assembler string, subset string, rec_no int, length int, depth double, circular boolean, seq string, imported boolean, header string"
    rows = [("l", "reads only", "debruijn_k41", "01", 0, 4, 30.0, False, "ACGT", False, ">1"), ("l", "both", "flye", "01", 0, 4, 30.0, False, "ACGT", True, ">1")]
    monkeypatch.setattr(jobs, "ensemble", lambda spark, root: spark.createDataFrame(rows, names), raising=False)
    monkeypatch.setattr(jobs, "kept_candidates", lambda spark, root: spark.createDataFrame(rows[1:], names))
    monkeypatch.setattr(jobs, "cut_lineage", settled)
    with pytest.raises(Stop) as stop:
        jobs.hybrid_assembly(spark, "")
    assert stop.value.args[0] == {("reads only", "debruijn_k41"), ("both", "flye")}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_seeds_are_not_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" not in _plan(pjobs.build_seed_index(spark, sf0001))


def test_contig_distances_match_sets_and_take_kmers_once(spark):
    import random

    rnd = random.Random(9)
    core = "".join(rnd.choice("ACGT") for _ in range(400))
    turned = core[::-1].translate(str.maketrans("ACGT", "TGCA"))
    seqs = [core, turned[100:], core[:200] + "N" + core[150:], "".join(rnd.choice("ACGT") for _ in range(90)), "ACGT"]
    rows = [Row(library_ID="l", sample=s, assembler="a", subset="01", rec_no=i, seq=q) for s in "st" for i, q in enumerate(seqs)]

    def kmers(q):
        found = {q[i : i + 51] for i in range(len(q) - 50)}
        return {min(x, x[::-1].translate(str.maketrans("ACGT", "TGCA"))) for x in found if "N" not in x}

    sets = [kmers(q) for q in seqs]
    got = ct.contig_distances(spark.createDataFrame(rows))
    # The k-mers are shuffled for the counts of common ones alone, not again for each use.
    assert "w0" not in _plan(got)
    got = got.collect()
    assert len(got) == 2 * 5 * 4
    for r in got:
        a, b = sets[r.a_rec_no], sets[r.b_rec_no]
        ab, ba = (1 - len(a & b) / len(x) if x else 1.0 for x in (a, b))
        assert r.d_ab == pytest.approx(ab) and r.distance == pytest.approx(max(ab, ba))
