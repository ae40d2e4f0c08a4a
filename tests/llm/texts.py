"""Texts made up for the tests, with copies, shared passages and odd rows."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id long, _text string, kept boolean, n long"


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A table with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 7, "other", None, 1) for i, t in rows], SCHEMA)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def corpus(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Numbered texts: plain ones, exact and near copies, a passage in many, periodic and odd ones."""
    rng = random.Random(seed)
    passage = words(rng, 130)
    texts: list[str | None] = []
    for n in range(40):
        own = words(rng, rng.randint(1, 250))
        if n % 3 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage
        texts.append(" ".join(own))
        if n % 5 == 0:
            near = own.copy()
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near).replace(" ", "\n", 3))
        if n % 8 == 0:
            texts += [texts[-1]] * 3
    line = "A line that many texts hold"
    texts += [f"{line}\none {n}\n  {line.upper()}\t\ntwo" for n in range(6)]
    texts += [None, "", " \t\n", "one", "One", "one two three four", "x" * 3000, "the " * 900, "\n" * 20, "end\r\n", "a  b  ", "日本語 " * 80]
    return list(enumerate(texts, 10))
