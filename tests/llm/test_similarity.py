import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from isoforge.llm import ngram_join, suffix_dedup, vector_dedup
from isoforge.llm.links import components, local_roots
from tests.llm.texts import SCHEMA, corpus, frame

VECTORS = "vec_id long, embedding array<float>, label int, links long, h1 string"


def shingles(text):
    text = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(rows):
    sets = [shingles(t) for _, t in rows]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    roots = local_roots(len(rows), *np.array(pairs).T)
    return {i: (len(s), rows[r][0]) for (i, _), s, r in zip(rows, sets, roots, strict=True)}


@pytest.mark.parametrize("frequent", [48, 3])
def test_similar_texts_match_all_pairs(spark, monkeypatch, frequent):
    rng, rows = random.Random(1), corpus()
    base = ["w%d" % rng.randrange(900) for _ in range(150)]
    for n in range(60):
        near = base.copy()
        for _ in range(n % 7):
            near[rng.randrange(150)] = f"other{n}"
        rows.append((500 + n, " ".join(near)))
    monkeypatch.setattr(ngram_join, "FREQUENT_TEXTS", frequent)
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(ngram_join, "FRAGMENT_NGRAMS", 2_000)
    got = ngram_join.similar_texts(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == similar(rows)


def test_overlaps_are_intersections():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 90, n).astype(np.uint64)) for n in rng.integers(1, 80, 40)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = ngram_join.overlaps(sets)
    np.fill_diagonal(got, np.diag(want))
    assert got.tolist() == want


def test_similar_texts_of_odd_tables(spark):
    docs = frame(spark, [(None, "a b c d e f"), (4, "A b c d e f"), (4, "A b c d e f"), (None, "alone"), (7, None)])
    got = ngram_join.similar_texts(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == [(0, 1, 0), (0, 2, 4), (4, 2, 4), (4, 2, 4), (7, 0, 7)]
    assert ngram_join.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(900, 200 + i) for i in range(50)] + [(3, 3), (None, 4), (7, 5)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{200 + i: 200 for i in range(50)}, 900: 200, 7: 5, 5: 5}


def vectors(seed=4):
    """Random vectors with near ones around the threshold, copies, and odd rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(150):
        one = rng.standard_normal(32)
        label = int(rng.integers(0, 3))
        rows.append((one, label))
        for noise in rng.choice([0, 0.05, 0.15, 0.2, 0.25], 2):
            rows.append((one * rng.uniform(0.1, 9) + noise * rng.standard_normal(32) * np.linalg.norm(one) / 32**0.5, label))
    rows += [rows[0]] * 40
    rows = [(i, v.astype(np.float32).tolist(), label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 5]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [3.0] * 5, 1)]


def test_near_vectors_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_VECTORS", 50)
    rows = vectors()
    n = len(rows)
    near = np.zeros((n, n), bool)
    for i, (_, a, label) in enumerate(rows):
        for j, (_, b, other) in enumerate(rows[:i]):
            if a and b and len(a) == len(b) and label is not None and label == other and None not in a + b:
                a_, b_ = np.array(a, float), np.array(b, float)
                with np.errstate(all="ignore"):
                    near[i, j] = near[j, i] = a_ @ b_ / np.sqrt(a_ @ a_ * (b_ @ b_)) >= 0.98
    roots = local_roots(n, *np.nonzero(near))
    got = vector_dedup.near_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS)).collect()
    assert {tuple(r) for r in got} == {(r[0], int(near[i].sum()), rows[roots[i]][0], bool(roots[i] == i)) for i, r in enumerate(rows)}


def test_vectors_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, [1.0, 2.0], 1, 1, ""), (None, [1.0, 2.0], 1, 1, ""), (6, [1.0, 2.0], 1, 1, ""), (None, [1.0, -2.0], 1, 1, "")], VECTORS)
    got = vector_dedup.near_duplicates(docs).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, 0, False), (0, 2, 6, False), (0, 2, 6, False), (6, 2, 6, True)]
    assert vector_dedup.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_needed_collisions_follow_the_recall():
    assert vector_dedup.needed_collisions(0.5) > vector_dedup.needed_collisions(0.9999) > 8


@pytest.mark.parametrize(("length", "stretches"), [(64, 50), (400, 50), (400, 3)])
def test_repeated_strings_match_all_windows(spark, monkeypatch, length, stretches):
    monkeypatch.setattr(suffix_dedup, "BUCKET_STRETCHES", stretches)
    rows = corpus()
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for text in data.values():
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    removed = 0
    for r in suffix_dedup.drop_repeated_strings(frame(spark, rows), length).collect():
        text = data[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            gone[at : at + length] |= seen[text[at : at + length]] > 1
        edges = np.diff(np.concatenate([[0], gone.astype(int), [0]]))
        assert r["n_bytes"] == len(text)
        assert [tuple(s) for s in r["spans"]] == list(zip(np.nonzero(edges > 0)[0].tolist(), np.nonzero(edges < 0)[0].tolist(), strict=True))
        assert bytes(r["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        removed += gone.sum()
    assert removed


def test_repeated_strings_of_odd_tables(spark):
    text = " ".join(map(str, range(200)))
    docs = frame(spark, [(None, text), (3, text), (3, text), (4, "short"), (4, "short"), (None, None)])
    got = suffix_dedup.drop_repeated_strings(docs).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in got) == [(0, ""), (0, ""), (3, ""), (3, ""), (4, "short"), (4, "short")]
    assert suffix_dedup.drop_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_without_id_repeat_strings_of_others(spark):
    passage = " ".join(map(str, range(200)))
    docs = frame(spark, [(None, f"one {passage}"), (7, f"{passage} two")])
    got = suffix_dedup.drop_repeated_strings(docs).collect()
    assert sorted(bytes(r["kept"]).decode() for r in got) == [" two", "one "]


def test_no_bucket_holds_all_of_a_frequent_anchor(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_STRETCHES", 10)
    passage = " ".join(map(str, range(200)))
    docs = frame(spark, [(n, f"{n} {passage} {n}") for n in range(300)])
    docs = docs.select("text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    sizes = [r["count"] for r in suffix_dedup.dealt_stretches(docs, 400).groupBy("bucket").count().collect()]
    assert sum(sizes) >= 300 and max(sizes) < 100


def test_ngram_counters_grow_with_the_texts():
    # Up to 6 GB, a counter serves about as many n-grams as it does for half a gigabyte.
    per_counter = [n / 2 ** ngram_join.counter_bits(n) for n in (500_000_000, 2_000_000_000, 6_000_000_000)]
    assert max(per_counter) < 2 * per_counter[0]
    assert ngram_join.counter_bits(0) == 21 and ngram_join.counter_bits(10**13) == 24
