import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from isoforge.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "a.example.net/en/": "block", "org/fr": "allow"}
SCHEMA = "page_id long, url string, host string, verdict int, features string"
# Addresses made up for the tests, with odd forms.
ODD = [
    None, "", "no address", "://", "http://NET/", "http://net", "http://fishnet/x", "https://www.Example.NET/en/1?x=http://org/fr/",
    "https://b.a.example.net/en/", "http://x.org/francs", "http://x.org?/fr", "http://x.org#/fr/", "HTTP://É.ORG/fr/É", "a\nb://x.net/\n/c?d", "http://a.net//b://c.org/fr",
]


def table(spark, urls):
    return spark.createDataFrame([(i, u, "h", 3, "f") for i, u in enumerate(urls)], SCHEMA)


def by_definition(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_their_definition(spark):
    got = url_filter.judge_urls(table(spark, ODD), RULES).collect()
    assert len(got) == len(ODD)
    for r in got:
        rule = by_definition(ODD[r["page_id"]])[2]
        assert (r["host"], r["path"], r["rule"]) == by_definition(ODD[r["page_id"]]), ODD[r["page_id"]]
        assert r["verdict"] == RULES[rule] if rule else r["verdict"] in ("allow", "block")


def test_features_match_their_definition(spark):
    for r in url_filter.lexical_features(table(spark, ODD)).collect():
        url = r["url"] or ""
        entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
        assert r["entropy"] == pytest.approx(entropy, abs=1e-9)
        assert r["url_length"] == len(url) and r["digit_ratio"] == pytest.approx(sum(c in "0123456789" for c in url) / max(len(url), 1))
    urls = ["http://a-b.c.d/e/f/1?x=1&y=2&&z#?w=1", "http://a#b?c=1"]
    got = url_filter.lexical_features(table(spark, urls)).orderBy("page_id").select("host_depth", "path_depth", "parameters", "hyphens", "suffix", "domain").collect()
    assert [tuple(r) for r in got] == [(2, 3, 3, 1, "d", "c.d"), (0, 0, 0, 0, "a", "a")]


def labelled(n, seed):
    """Addresses that are blocked for many parameters or digits, or for their domain."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        bad = rng.random() < 0.5
        kind = rng.randrange(3) if bad else -1
        host = f"h{''.join(rng.choice('abcdef') for _ in range(6))}.{'spam' if kind == 0 else 'site'}.test"
        path = "".join(rng.choice("0123456789" if kind == 1 else "ghijklm") for _ in range(12))
        query = "&".join(f"{c}=x" for c in "abcdef"[: 6 if kind == 2 else rng.randrange(2)])
        rows.append((f"http://{host}/{path}?{query}", "block" if bad else "allow"))
    return rows


def test_trees_judge_held_out_addresses(spark):
    known, new = labelled(1500, 1), labelled(500, 2)
    model = url_filter.train(spark.createDataFrame(known, "url string, verdict string"))
    got = url_filter.block_chance(spark.createDataFrame(new, "url string, verdict string"), model)
    right = got.agg(F.avg(((F.col("block_chance") >= 0.5) == (F.col("verdict") == "block")).cast("int"))).first()[0]
    assert right > 0.97


def test_few_labels_and_empty_tables(spark):
    pages = table(spark, ["http://a.test/", "http://b.org/fr/", None])
    assert {r["verdict"] for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, {"b.org/": "block"}).collect()} == {"block"}
    repeated = pages.unionByName(pages)
    assert url_filter.judge_urls(repeated, RULES).count() == 6
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
