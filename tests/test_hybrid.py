import random

from isoforge.operators.longreads import read_stats
from isoforge.plans.contigs import polish_draft, sample_long_reads


def bases(rnd, n):
    return "".join(rnd.choice("ACGT") for _ in range(n))


def rc(s):
    return s[::-1].translate(str.maketrans("ACGT", "TGCA"))


def mates(rnd, genome, circular, n, name, size=120, insert=300):
    """Pairs that face each other, from both strands."""
    whole, rows = genome + genome[:insert] if circular else genome, []
    for i in range(n):
        at = rnd.randrange(len(whole) - insert + 1)
        piece = whole[at : at + insert]
        piece = rc(piece) if i % 2 else piece
        rows += [(f"{name}{i}", 1, piece[:size]), (f"{name}{i}", 2, rc(piece)[:size])]
    return rows


def test_planted_errors_are_polished_away(spark):
    rnd = random.Random(12)
    line, circle = bases(rnd, 3000), bases(rnd, 1500)
    # A substitution, a missing base, two missing bases, two extra bases, and an error at the circle's origin.
    other = dict(zip("ACGT", "CGTA", strict=True))
    wrong = line[:500] + other[line[500]] + line[501:1000] + line[1001:1500] + line[1502:2000] + "GT" + line[2000:]
    drafts = spark.createDataFrame([("l", "s", "1", False, wrong), ("l", "s", "2", True, other[circle[0]] + circle[1:])], "library_ID string, sample string, contig_id string, circular boolean, seq string")
    rows = mates(rnd, line, False, 500, "a") + mates(rnd, circle, True, 250, "b")
    reads = spark.createDataFrame([("l", "s", i, m, s, "I" * len(s)) for i, m, s in rows], "library_ID string, sample string, read_id string, mate int, seq string, qual string")
    got = {r["contig_id"]: r["seq"] for r in polish_draft(drafts, reads).collect()}
    assert got == {"1": line, "2": circle}


def test_all_long_runs_of_a_sample_count(spark):
    runs = spark.createDataFrame([("l", "s", "r1"), ("l", "s", "r2"), ("l", "t", "r1")], "library_ID string, sample string, run string")
    rows = [(run, 0, i, f"{run}.{i}", 2000, "A" * 2000, "I" * 2000) for run in ("r1", "r2", "r3") for i in range(3)]
    reads = spark.createDataFrame(rows, "run string, mate int, read_ord long, read_id string, length int, seq string, qual string")
    kept = sample_long_reads(runs, reads)
    assert {r["run"]: r["input_read_count"] for r in read_stats(kept).collect()} == {"l/s": 6, "l/t": 3}
    assert kept.select("run", "read_ord").distinct().count() == 9
