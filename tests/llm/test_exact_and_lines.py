import hashlib

from pyspark.sql import functions as F

from isoforge.llm.exact_dedup import drop_exact_duplicates, exact_groups
from isoforge.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import SCHEMA, corpus, frame


def test_exact_groups_match_a_dictionary(spark):
    rows = corpus()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    got = exact_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = dict(rows)[row["doc_id"]] or ""
        same = groups[text]
        want = (max(same), len(same), row["doc_id"] == max(same), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(row)[1:] == want


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = frame(spark, [(1, "a"), (2, "b"), (3, "a")])
    got = exact_groups(docs, hash128=lambda text: [F.lit(1), F.lit(2)]).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == {(1, 3, 2), (2, 2, 1), (3, 3, 2)}


def test_rows_without_id_and_repeated_rows(spark):
    docs = frame(spark, [(None, "a"), (None, "a"), (5, "b"), (5, "b"), (None, "b")])
    kept = drop_exact_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.filter("text = 'a' or doc_id = 5").select("doc_id", "text").collect()))
    assert drop_exact_duplicates(docs).columns == docs.columns


def _without_repeats(rows):
    strip, owner = " \t\n\x0b\x0c\r", {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        keys = [line.strip(strip).translate(lower) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 10 or owner.get(key, i) == i]
        for key in keys:
            owner.setdefault(key, i)
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_repeated_lines_match_a_walk_over_all_documents(spark):
    rows = corpus()
    want = sorted(_without_repeats(rows))
    for batches, fan_out in ((1, 2), (7, 2)):
        got = drop_repeated_lines(frame(spark, rows), batches=batches, fan_out=fan_out)
        assert sorted(map(tuple, got.collect())) == want
    assert any(dropped for _, _, dropped, _ in want)


def test_lines_of_rows_without_id_and_repeated_rows(spark):
    line = "a line to repeat"
    got = drop_repeated_lines(frame(spark, [(None, line), (None, line), (4, line), (4, line), (9, f"{line}\nx")])).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in got) == [(0, 1), (0, 1), (4, 0), (4, 0), (9, 1)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_groups(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
