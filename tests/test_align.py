import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Row
from isoforge.operators.align import align_reads


def _rc(s):
    return s[::-1].translate(str.maketrans("ACGT", "TGCA"))


def bases(rnd, n):
    return "".join(rnd.choice("ACGT") for _ in range(n))


def placements(spark, reads, contigs):
    """Placed reads as {read: {(contig, position, strand, CIGAR, edits)}}."""
    rows = [Row(library_ID="l", sample="s", read_id=i, mate=1, seq=s, qual="I" * len(s)) for i, s in reads.items()]
    drafts = [Row(library_ID="l", sample="s", contig_id=i, seq=s, circular=c) for i, s, c in contigs]
    got = {}
    for r in align_reads(spark.createDataFrame(rows), spark.createDataFrame(drafts)).collect():
        cigar = "".join(f"{op['len']}{op['op']}" for op in r.cigar)
        got.setdefault(r.read_id, set()).add((r.contig_id, r.pos, r.strand, cigar, r.nm))
    return got


def test_reads_are_placed_where_they_were_taken(spark):
    rnd = random.Random(2)
    repeat = bases(rnd, 120)
    contig = bases(rnd, 900) + repeat + bases(rnd, 700) + repeat + bases(rnd, 300)
    truth, reads = {}, {}
    for n, (pos, strand, subs) in enumerate([(10, "+", 0), (500, "-", 2), (1500, "+", 5), (2000, "-", 0)]):
        s = list(contig[pos : pos + 100])
        for i in range(subs):
            j = 7 + 17 * i + (i > 2) * 6
            s[j] = "A" if s[j] != "A" else "C"
        reads[f"r{n}"] = "".join(s) if strand == "+" else _rc("".join(s))
        truth[f"r{n}"] = {("c1", pos, strand, "100M", subs)}
    # Made-up odd rows for the test: a read inside the repeat, a read far from everything, an N-only read.
    reads |= {"rep": repeat[10:110], "none": bases(rnd, 100), "ns": "N" * 60}
    truth["rep"] = {("c1", 910, "+", "100M", 0), ("c1", 1730, "+", "100M", 0)}
    assert placements(spark, reads, [("c1", contig, False)]) == truth


def test_reads_over_gaps_origins_and_ends(spark):
    rnd = random.Random(7)
    line, circle, small = bases(rnd, 9000), bases(rnd, 5000), bases(rnd, 90)
    other = dict(zip("ACGT", "CGTA", strict=True))
    reads = {
        "deletion": line[4000:4070] + line[4073:4150],
        "insertion": line[6000:6050] + "GATTACA"[:4] + line[6050:6140],
        "both": _rc(line[1000:1040] + line[1041:1090] + "TT" + line[1090:1150]),
        "origin": circle[-60:] + circle[:90],
        "origin reversed": _rc(circle[-20:] + circle[:50] + circle[51:130]),
        "over the end": line[-140:] + other[line[-1]] * 5,
        "before the start": other[line[0]] * 3 + line[:120],
        "round and round": (small * 3)[30:180],
    }
    got = placements(spark, reads, [("line", line, False), ("circle", circle, True), ("small", small, True)])
    cigars = {i: {(c, strand, nm) for c, _, strand, _, nm in found} for i, found in got.items()}
    assert cigars == {
        "deletion": {("line", "+", 3)},
        "insertion": {("line", "+", 4)},
        "both": {("line", "-", 3)},
        "origin": {("circle", "+", 0)},
        "origin reversed": {("circle", "-", 1)},
        "over the end": {("line", "+", 5)},
        "before the start": {("line", "+", 3)},
        "round and round": {("small", "+", 0)},
    }
    assert {p for _, p, _, _, _ in got["origin"]} == {4940} and {c for *_, c, _ in got["origin"]} == {"150M"}
    assert {p for _, p, _, _, _ in got["origin reversed"]} == {4980}
    assert {(p, c) for _, p, _, c, _ in got["before the start"]} == {(0, "3S120M")}
    assert {(p, c) for _, p, _, c, _ in got["over the end"]} == {(8860, "140M5S")}
    assert {p for _, p, _, _, _ in got["round and round"]} == {30}
    # Gaps stand as far left as equal bases allow.
    for name, at, op, size in [("deletion", 4070, "D", 3), ("insertion", 6050, "I", 4)]:
        ((_, pos, _, cigar, _),) = got[name]
        before = int(cigar.split("M")[0])
        assert f"{size}{op}" in cigar and pos + before <= at


def fewest_edits(read, window):
    """Edit distance of the read to any stretch of the window, cell by cell."""
    row = [0] * (len(window) + 1)
    for i, base in enumerate(read, 1):
        last, row = row, [i]
        for j, other in enumerate(window, 1):
            row.append(min(last[j - 1] + (base != other), last[j] + 1, row[-1] + 1))
    return min(row)
