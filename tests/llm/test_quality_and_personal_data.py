import random
import re

import numpy as np

from isoforge.llm import personal_data, quality
from tests.llm.texts import SCHEMA, corpus, frame, words

# Made up for these tests; none of it belongs to anybody.
CONTACTS = [
    "write to a.b+c@mail.example.org or call +1 (555) 010-9999 now",
    "card 4539 1488 0343 6467 and 4539-1488-0343-6467, host 10.0.255.1:80",
    "a@b.cc@d.ee x@y @z.com 1.2.3.4.5.6.7.8 999.1.1.1 v1.2.3 +12345678901234567",
    "4539148803436468 45391488034364670000 é@é.com 1@2.3",
]


def by_definition(text):
    def digits(span):
        return re.sub("[^0-9]", "", span)

    def luhn(number):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    found = [(k, *m.span()) for k, (pattern, valid) in enumerate(checks) for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], s[0]))


def people(n=300, seed=8):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        number = "".join(rng.choice("0123456789") for _ in range(10))
        kinds = [f"+1 ({number[:3]}) {number[3:6]}-{number[6:]}", f"u{number[:4]}@host{i}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), str(rng.randrange(9999)), ""]
        rows.append((i, " ".join([*words(rng, 8), rng.choice(kinds), *words(rng, 8)])))
    return rows


def test_patterns_match_their_definitions():
    rng = random.Random(3)
    noise = ["".join(rng.choice("0123456789.-+ @a()") for _ in range(60)) for _ in range(2000)]
    for text in [*CONTACTS, *noise, "", "7" * 100_000, "1." * 20_000]:
        if len(text) < 1000:
            assert sorted(personal_data.pattern_spans(text)[0], key=lambda s: (s[1], s[0])) == by_definition(text), text
        else:
            personal_data.pattern_spans(text)


def test_field_adds_numbers_without_their_check_digit(spark):
    valid = [(1000 + i, f"paid with {n} today") for i, n in enumerate(["4539148803436467", "5555555555554444", "4111111111111111"] * 8)]
    field = personal_data.train(frame(spark, people() + valid))
    rows = [(1, "paid with 4539148803436468 today"), (2, "page 17 of 2024"), (3, None), (4, ""), (5, CONTACTS[0]), (5, CONTACTS[0]), (None, "x")]
    got = personal_data.find_personal_data(frame(spark, rows), field).collect()
    assert len(got) == len(rows)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in got}
    assert spans[1] == [("card", 10, 26)]
    assert spans[2] == spans[3] == spans[4] == []
    assert [s[0] for s in spans[5]] == ["email", "phone"]
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(frame(spark, rows), field).collect()}
    assert hidden[5] == "write to <EMAIL> or call <PHONE> now"
    assert hidden[3] is None and hidden[2] == rows[1][1]


def test_field_without_examples_adds_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    field = personal_data.train(empty)
    assert field.spans("4539148803436468") == []
    assert personal_data.find_personal_data(empty, field).count() == 0


def shouted(rows):
    """Every third text written as junk, with its label."""
    return [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t, int(i % 3 > 0)) for i, t in rows]


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    rows = shouted([(i, " ".join(words(rng, rng.randint(5, 200)))) for i in range(600)])
    labels = spark.createDataFrame([(i, q, 3) for i, _, q in rows if i < 400] + [(None, 1, 0), (1, None, 0), (9999, 1, 0)], "doc_id long, quality int, score int")
    docs = frame(spark, [(i, t) for i, t, _ in rows] + corpus()[-12:] + [(None, "x")])
    scores = quality.score_documents(docs, quality.train(docs, labels)).collect()
    assert len(scores) == 613 and all(0 <= r["score"] <= 1 for r in scores)
    known = {i: q for i, _, q in rows if i >= 400}
    right = [(r["score"] >= 0.7) == known[r["doc_id"]] for r in scores if r["doc_id"] in known]
    assert np.mean(right) > 0.97


def test_quality_without_labels_or_with_one_kind(spark):
    docs = frame(spark, corpus())
    none = spark.createDataFrame([], "doc_id long, quality int")
    good = spark.createDataFrame([(10, 1), (11, 1)], "doc_id long, quality int")
    for labels in (none, good):
        assert quality.score_documents(docs, quality.train(docs, labels)).filter("score < 0.7").count() == 0
    assert quality.score_documents(spark.createDataFrame([], SCHEMA), quality.train(docs, good)).count() == 0


def test_every_labelled_document_counts(spark, monkeypatch):
    """The model is that of all pairs within groups, whichever document is left out."""
    rng = np.random.default_rng(4)
    width = len(quality.KINDS) + 5
    measured, good = rng.normal(size=(60, width)), rng.random(60) < 0.6
    rows = [(i, bool(g), [float(v) for v in m]) for i, (m, g) in enumerate(zip(measured, good, strict=True))]
    schema = "id long, good boolean, measured array<double>"
    model = quality.fit_preferences(spark.createDataFrame(rows, schema))
    x = (measured - model.mean) / (measured.std(axis=0) + 1e-6)
    weights = model.weights * (measured.std(axis=0) + 1e-6)
    pairs = (x[good][:, None] - x[~good][None]).reshape(-1, width)
    slope = -(pairs / (1 + np.exp(pairs @ weights))[:, None]).mean(axis=0) + quality.PENALTY * weights
    assert np.abs(slope).max() < 1e-6
    assert np.isclose(model.cut, np.quantile(x @ weights, (~good).mean(), method="midpoint"))
    for left_out in (0, 59):
        fewer = quality.fit_preferences(spark.createDataFrame([r for r in rows if r[0] != left_out], schema))
        assert np.abs(fewer.weights - model.weights).max() > 1e-6
    # With several groups and one rare kind, each group still has both kinds.
    monkeypatch.setattr(quality, "GROUP_ROWS", 10)
    rare = [(i, i % 20 == 0, r[2]) for i, r in enumerate(rows)]
    assert np.abs(quality.fit_preferences(spark.createDataFrame(rare, schema)).weights).max() > 0.01
