"""Judge web addresses: written rules first, gradient-boosted trees for the rest.

The trees see only the address: its length and depth, the share of digits, the entropy of
its characters, the number of its parameters, and how often addresses with the same host
suffix were blocked among the labelled ones. Everything is computed with DataFrame functions
and Spark's own boosted trees, so no row leaves the JVM and no step but training shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoforge.llm.store import settle

ALLOW, BLOCK = "allow", "block"
# Labelled addresses that the trees are fitted on, about, at most.
SAMPLE_ROWS = 50_000
# Labelled addresses are dealt into so many folds; a row's suffix statistics come from the others.
FOLDS = 5
# A suffix's share of blocked addresses is drawn to the share of all by so many addresses.
PRIOR_ROWS = 20.0

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "host_digit_ratio", "hyphens", "entropy", "parameters", "suffix_share", "domain_share"]


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    small letters; empty for a null or an address without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule ``example.com/en/`` fits the host ``example.com`` and its subdomains when the path
    starts with ``/en/``. Of equally long rules the first in reverse alphabetical order wins.
    Every rule is an expression of its own, which suits lists of up to some hundred rules.
    """
    fits = []
    for rule, verdict in rules.items():
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith(f".{domain}")
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & path.startswith(slash + rest), found))
    # Two nulls, as the greatest of several needs two values at least.
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    return F.greatest(none, none, *fits)


def _entropy(text: Column) -> Column:
    """Bits per character: the log of the length less the mean log of how often each occurs."""
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))).cast("double"))
    logs = F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1.0)))).otherwise(0.0))
    return F.when(F.length(text) > 0, F.log2(F.greatest(F.length(text), F.lit(1))) - logs / F.greatest(F.length(text), F.lit(1))).otherwise(0.0)


def lexical_features(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with the features of the address alone, and the host's last label and last
    two labels as ``suffix`` and ``domain``. A null address has those of an empty one."""
    url, host, path = F.coalesce(F.col(url_col), F.lit("")), host_of(url_col), path_of(url_col)

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def share(text: Column) -> Column:
        return count(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    # Only the query, from the first question mark to a following number sign, holds parameters.
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    return pages.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length(host).cast("double"),
            "path_length": F.length(path).cast("double"),
            "host_depth": count(host, r"\."),
            "path_depth": count(path, "/[^/]"),
            "digit_ratio": share(url),
            "host_digit_ratio": share(host),
            "hyphens": count(host, "-"),
            "entropy": _entropy(url),
            "parameters": count(query, "[^&]+"),
            "suffix": F.substring_index(host, ".", -1),
            "domain": F.substring_index(host, ".", -2),
        }
    )


@dataclass
class UrlModel:
    """Boosted trees with the suffix statistics of their sample; without trees, every
    address has the same ``base`` chance to be blocked."""

    base: float
    shares: DataFrame | None = None
    trees: GBTClassificationModel | None = None


def _share(blocked: Column, count: Column, base: float) -> Column:
    return (F.coalesce(blocked, F.lit(0)) + PRIOR_ROWS * base) / (F.coalesce(count, F.lit(0)) + PRIOR_ROWS)


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "verdict", sample_rows: int = SAMPLE_ROWS, rounds: int = 20, depth: int = 4, seed: int = 11) -> UrlModel:
    """Fit the trees on labelled addresses (``allow`` or ``block``; others take no part).

    A hash of the address picks about ``sample_rows`` of them, so equal addresses are in or
    out together. Without labelled addresses everything is allowed, and with one kind only,
    everything is of that kind.
    """
    known = labelled.filter(F.col(label_col).isin(ALLOW, BLOCK) & F.col(url_col).isNotNull())
    known = known.select(F.col(url_col).alias("url"), (F.col(label_col) == BLOCK).cast("double").alias("blocked"))
    rows, blocked = known.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if blocked in (0, rows):
        return UrlModel(1.0 if blocked else 0.0)
    base, place = blocked / rows, F.pmod(F.xxhash64("url"), F.lit(1 << 30))
    sample = known.filter(place < min(1.0, sample_rows / rows) * (1 << 30)).withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(FOLDS)))
    sample = settle(lexical_features(sample), "labelled_urls")
    shares = None
    for name in ("suffix", "domain"):
        folds = sample.groupBy(name, "fold").agg(F.sum("blocked").alias("fold_blocked"), F.count("*").alias("fold_count"))
        whole = folds.groupBy(name).agg(F.sum("fold_blocked").alias("all_blocked"), F.sum("fold_count").alias("all_count"))
        others = _share(F.col("all_blocked") - F.col("fold_blocked"), F.col("all_count") - F.col("fold_count"), base)
        sample = sample.join(folds.join(whole, name).select(name, "fold", others.alias(f"{name}_share")), [name, "fold"])
        own = whole.select(F.lit(name).alias("kind"), F.col(name).alias("name"), _share(F.col("all_blocked"), F.col("all_count"), base).alias("share"))
        shares = own if shares is None else shares.unionByName(own)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("features", "blocked")
    trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, seed=seed).fit(rows)
    return UrlModel(base, settle(shares, "suffix_shares"), trees)


def block_chance(pages: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """``pages`` with ``block_chance``, from 0 to 1."""
    if model.trees is None:
        return pages.withColumn("block_chance", F.lit(model.base))
    measured = lexical_features(pages.select(F.struct("*").alias("page"), F.col(url_col).alias("url")))
    for name in ("suffix", "domain"):
        # No more suffixes than addresses in the bounded sample, so every task can hold them.
        known = model.shares.filter(F.col("kind") == name).select(F.col("name").alias(name), F.col("share").alias(f"{name}_share"))
        measured = measured.join(F.broadcast(known), name, "left").fillna(model.base, [f"{name}_share"])
    scored = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(measured))
    return scored.select("page.*", vector_to_array("probability")[1].alias("block_chance"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """One row per input row: ``id_col``, host, path, rule, verdict and block_chance.

    ``rules`` maps hosts with a path (``example.com/en/``) to ``allow`` or ``block``. Where no
    rule fits, the trees decide. They learn from ``labelled`` (url, verdict), or from the
    addresses that the rules settle if none are given. A null or broken address has an empty
    host and path and is judged by the trees like others. Repeated rows and null ids are rows
    like others, further columns are left out, and an empty table gives an empty result.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host_of("url"), "path": path_of("url")})
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = urls.select("url", "found.verdict")
    judged = block_chance(urls, train(labelled, label_col="verdict"))
    learned = F.when(F.col("block_chance") >= threshold, BLOCK).otherwise(ALLOW)
    return judged.select(F.col("id").alias(id_col), "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "block_chance")
