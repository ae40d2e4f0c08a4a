import random
import re

import numpy as np
import pyarrow as pa
import pytest

from isoforge.llm import periodic_runs
from tests.llm.texts import SCHEMA, corpus, frame


def runs_by_definition(words, repeats=4, min_words=6):
    """Every period tried at every place."""
    n, found = len(words), {}
    for period in range(1, n // repeats + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(min_words, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts():
    """Texts made up of few words, with runs side by side, inside each other and overlapping."""
    rng, texts = random.Random(9), []
    for n in range(300):
        words = []
        while len(words) < rng.randrange(1, 160):
            unit = [rng.choice("ab" if n % 2 else "abcdEe") for _ in range(rng.randrange(1, 12))]
            words += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[: rng.randrange(len(unit))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + ["A a A a A a A a", "x" * 9, " y " * 5, "y " * 6, "é " * 7]


@pytest.mark.parametrize("block", [1 << 22, 200])
def test_runs_match_their_definition(spark, monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "SEARCHED_BYTES", block)
    rows = corpus() + list(enumerate(periodic_texts(), 1000))
    got = periodic_runs.collapse_runs(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    text, some = dict(rows), 0
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", text[r["doc_id"]] or "")
        runs = [tuple(run) for run in r["runs"]]
        assert runs == runs_by_definition(words), text[r["doc_id"]]
        assert r["collapsed"] == collapsed(words, runs)
        some += len(runs)
    assert some > 500


def test_very_long_texts():
    unit = [str(i) for i in range(1000)]
    words = ["x"] * 50_000 + unit * 50 + ["end"]
    runs, texts = periodic_runs.collapse_block(pa.array([" ".join(words), "y y"]), 4, 6)
    assert runs.to_pylist() == [[{"start": 0, "length": 50_000, "period": 1}, {"start": 50_000, "length": 50_000, "period": 1000}], []]
    assert texts.to_pylist() == [" ".join(["x", *unit, "end"]), "y y"]


def test_odd_tables(spark):
    got = periodic_runs.collapse_runs(frame(spark, [(None, "a a a a a a a"), (3, "b"), (3, "b"), (None, None)])).collect()
    assert sorted((r["doc_id"] or 0, len(r["runs"]), r["collapsed"]) for r in got) == [(0, 0, ""), (0, 1, "a"), (3, 0, "b"), (3, 0, "b")]
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fewer_than_three_repeats_are_refused():
    with pytest.raises(ValueError, match="three"):
        periodic_runs.find_runs(np.zeros(5, np.uint64), np.zeros(5, np.int64), 2, 6)
