"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers exactly as they
are defined. The random field adds what is written like them but breaks a definition, such
as a phone number without a plus sign. It looks at stretches of words with digits or an @,
splits them into atoms, and scores candidate segments of several atoms as a whole, by type;
dynamic programming over segments of bounded length picks boundaries and types jointly. It
learns from the pattern matches of a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Documents that the random field is trained on at most: the first in a hashed order.
SAMPLE_ROWS = 20_000
# Distinct stretches taken from them, and the characters of a stretch that takes part.
SAMPLE_STRETCHES, STRETCH_CHARS = 400, 120
# Atoms in a segment at most.
SEGMENT_ATOMS = 14
STEPS = 80

Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where its run of digits does, so no later start needs a try.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HOT = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_DIGITS = re.compile(r"[0-9]+")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(kind, start, end) of all valid matches, and of those that fail their check."""
    good = [(0, a, b) for a, b in _emails(text)]
    bad = []
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            (good if all(len(p) < 4 and int(p or 0) <= 255 for p in parts) else bad).append((1, *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = "".join(_DIGITS.findall(m[0]))
                (good if 14 <= len(digits) <= 19 and _luhn(digits) else bad).append((2, *m.span()))
        for m in _PHONE.finditer(text):
            (good if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15 else bad).append((3, *m.span()))
    return good, bad


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words that hold a digit or an @, one white space apart."""
    done = 0
    while hot := _HOT.search(text, done):
        start = hot.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = _WORD.match(text, start).end()
        while (word := _WORD.match(text, end + 1)) and _HOT.search(text, word.start(), word.end()):
            end = word.end()
        yield start, end
        done = end


def _sort(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.isalpha() else char


def segment_features(text: str, start: int, end: int) -> list[str]:
    """What a segment is like as a whole, and what stands next to it."""
    own = text[start:end]
    groups = [len(g) for g in _DIGITS.findall(own)]
    signs = "".join(sorted({c for c in own if not c.isalnum()}))
    return [
        "any",
        f"digits {min(sum(groups), 20)}",
        f"groups {groups[:8]}" if "@" not in own else f"dots {own.rpartition('@')[2].count('.') > 0}",
        f"signs {signs}",
        f"letters {any(map(str.isalpha, own))} {own.count('@')}",
        f"ends {_sort(own[0])} {_sort(own[-1])}",
        f"before {_sort(text[start - 1]) if start else ''}",
        f"after {_sort(text[end]) if end < len(text) else ''}",
    ]


@dataclass
class Lattice:
    """Candidate segments of one stretch: atom numbers, and feature numbers (-1 if unknown)."""

    bounds: list[int]
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


def lattice(text: str, numbers: dict[str, int], grow: bool = False) -> Lattice:
    bounds = [m.start() for m in _ATOM.finditer(text)] + [len(text)]
    spans = [(i, j) for j in range(1, len(bounds)) for i in range(max(0, j - SEGMENT_ATOMS), j) if _HOT.search(text, bounds[i], bounds[j])]
    rows = [segment_features(text, bounds[i], bounds[j]) for i, j in spans]
    if grow:
        for row in rows:
            for name in row:
                numbers.setdefault(name, len(numbers))
    i, j = np.array(spans, np.int64).reshape(-1, 2).T
    return Lattice(bounds, i, j, np.array([[numbers.get(n, -1) for n in row] for row in rows], np.int64).reshape(len(rows), -1))


class SpanField:
    """Weights per kind and feature; atoms outside entities score 0."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.weights = np.zeros((len(KINDS), 1))

    def _scores(self, one: Lattice) -> np.ndarray:
        return self.weights[:, one.features].sum(axis=2)

    def fit(self, examples: list[tuple[str, list[Span]]]) -> None:
        """Raise the likelihood of the given spans among all segmentations, by AdaGrad."""
        grids = [lattice(text, self.numbers, grow=True) for text, _ in examples]
        # The last column, which -1 points to, stands for unknown features and stays 0.
        self.weights = np.zeros((len(KINDS), len(self.numbers) + 1))
        seen = np.full_like(self.weights, 1e-6)
        gold = []
        for one, (_, spans) in zip(grids, examples, strict=True):
            place = {b: n for n, b in enumerate(one.bounds)}
            number = {pair: n for n, pair in enumerate(zip(one.first.tolist(), one.last.tolist(), strict=True))}
            gold.append([(k, number[place[a], place[b]]) for k, a, b in spans if (place.get(a), place.get(b)) in number])
        for _ in range(STEPS):
            slope = -1e-3 * self.weights
            for one, spans in zip(grids, gold, strict=True):
                expected = -self._marginals(one)
                for kind, segment in spans:
                    expected[kind, segment] += 1
                for kind in range(len(KINDS)):
                    np.add.at(slope[kind], one.features, expected[kind][:, None])
            slope[:, -1] = 0
            seen += slope**2
            self.weights += 0.5 * slope / np.sqrt(seen)

    def _marginals(self, one: Lattice) -> np.ndarray:
        scores, n = self._scores(one), len(one.bounds)
        ends, starts = [np.nonzero(one.last == a)[0] for a in range(n)], [np.nonzero(one.first == a)[0] for a in range(n)]
        ahead, behind = np.zeros(n), np.zeros(n)
        for a in range(1, n):
            ahead[a] = np.logaddexp.reduce([ahead[a - 1], *(ahead[one.first[ends[a]]] + scores[:, ends[a]]).ravel()])
        for a in range(n - 2, -1, -1):
            behind[a] = np.logaddexp.reduce([behind[a + 1], *(behind[one.last[starts[a]]] + scores[:, starts[a]]).ravel()])
        return np.exp(ahead[one.first] + scores + behind[one.last] - ahead[-1])

    def spans(self, text: str) -> list[Span]:
        """The best segmentation's entities."""
        one = lattice(text, self.numbers)
        if not len(one.first):
            return []
        scores = self._scores(one)
        kinds, best = scores.argmax(axis=0).tolist(), scores.max(axis=0).tolist()
        total, choice = [0.0] * len(one.bounds), [-1] * len(one.bounds)
        # Segments are in order of their last atom.
        segment, first, last = 0, one.first.tolist(), one.last.tolist()
        for a in range(1, len(total)):
            total[a] = total[a - 1]
            while segment < len(last) and last[segment] == a:
                if total[first[segment]] + best[segment] > total[a]:
                    total[a], choice[a] = total[first[segment]] + best[segment], segment
                segment += 1
        found, a = [], len(total) - 1
        while a > 0:
            if choice[a] < 0:
                a -= 1
            else:
                found.append((kinds[choice[a]], one.bounds[first[choice[a]]], one.bounds[a]))
                a = first[choice[a]]
        return found[::-1]


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> SpanField:
    """Fit the random field to the pattern matches of at most ``sample_rows`` documents.

    Stretches with a match that fails its check are left out, for they may be either. A
    sample without any digits and addresses gives a field that adds nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded by its parameter, so it can be sent to every task.
    sample = rows.select("id").filter("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    def kernel(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shapes: dict[str, str] = {}
            for text in frame["text"].dropna():
                for a, b in stretches(text):
                    own = text[a:b]
                    if b - a <= STRETCH_CHARS and not pattern_spans(own)[1]:
                        # One stretch for each way to write digits and letters.
                        shapes.setdefault(re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", own)), own)
            yield pd.DataFrame({"shape": list(shapes), "stretch": list(shapes.values())})

    found = rows.join(F.broadcast(sample), "id").select("text").mapInPandas(kernel, "shape string, stretch string")
    found = found.groupBy("shape").agg(F.count("*").alias("n"), F.min("stretch").alias("stretch")).orderBy(F.desc("n"), "shape").limit(SAMPLE_STRETCHES)
    examples = [(row["stretch"], pattern_spans(row["stretch"])[0]) for row in found.collect()]
    field = SpanField()
    if examples:
        field.fit(examples)
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and these with what the field adds beside them, by start and kind."""
    base, _ = pattern_spans(text)
    added = []
    for a, b in stretches(text):
        held = [(s, e) for _, s, e in base if s < b and e > a]
        for kind, start, end in field.spans(text[a:b]):
            if not any(s < end + a and e > start + a for s, e in held):
                added.append((kind, start + a, end + a))

    def order(span: Span) -> tuple[int, int]:
        return span[1], span[0]

    return sorted(base, key=order), sorted(base + added, key=order)


def find_personal_data(docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, and the arrays ``patterns`` and ``spans`` of
    (kind, start, end), in code points. ``spans`` holds ``patterns``; a null text has none."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"patterns {spans}, spans {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [all_spans(text, field) for text in texts]
        return pd.DataFrame({name: [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in f[i]] for f in found] for i, name in enumerate(("patterns", "spans"))})

    return rows.select(F.col(id_col), find("text").alias("found")).select(id_col, "found.patterns", "found.spans")


def redact(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind, such as <EMAIL>. Spans
    that overlap are replaced as one, by the kind of the first. A null text stays null."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            parts, done = [], 0
            for kind, start, end in all_spans(text, field)[1]:
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
                done = max(done, end)
            return "".join(parts) + text[done:]

        return texts.map(one)

    return docs.withColumn(text_col, hide(F.col(text_col)))
