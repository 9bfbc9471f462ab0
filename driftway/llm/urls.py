"""Allowing and blocking pages by their URL: written rules first, a trained model for the rest.

The model is a set of gradient-boosted trees on what a URL looks like: lengths, depth, share of digits,
entropy, number of parameters and how often its top-level domain was blocked among labelled URLs.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["url_length", "host_length", "host_labels", "host_hyphens", "path_length", "depth", "digit_share", "entropy",
            "n_parameters", "suffix_blocked", "suffix_count"]


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: str) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """(name, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_looks(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with host, path, suffix and the lexical features of their URLs; a null URL looks like an empty one."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    length = F.char_length(url)
    share = lambda sign: F.regexp_count(url, F.concat(F.lit(r"\Q"), sign, F.lit(r"\E"))) / length
    return (pages.withColumn("host", host_of(url_column)).withColumn("path", path_of(url_column))
            .withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("url_length", length.cast("double"))
            .withColumn("host_length", F.char_length("host").cast("double"))
            .withColumn("host_labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("host_hyphens", F.regexp_count("host", F.lit("-")).cast("double"))
            .withColumn("path_length", F.char_length("path").cast("double"))
            .withColumn("depth", F.regexp_count("path", F.lit("/[^/]")).cast("double"))
            .withColumn("digit_share", F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)))
            .withColumn("entropy", F.aggregate(
                F.array_distinct(F.filter(F.split(url, ""), lambda sign: (sign != "") & (sign != "\\"))), F.lit(0.0),
                lambda total, sign: total - share(sign) * F.log2(share(sign))))
            .withColumn("n_parameters", F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double")))


class UrlModel(NamedTuple):
    """Trees and the suffix statistics they were trained with; without trees, one verdict for all."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    only: str

    def assemble(self, looks: DataFrame) -> DataFrame:
        known = (looks.join(self.suffixes, "suffix", "left")
                 .fillna({"suffix_blocked": 0.5, "suffix_count": 0.0}))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def fit(labelled: DataFrame, url_column: str = "url", max_rows: int = 20_000, n_trees: int = 10, depth: int = 3) -> UrlModel:
    """A model trained on ``labelled``, which has URLs and their verdict, ``allow`` or ``block``.

    Suffix statistics count all labelled URLs.  The trees see about ``max_rows`` of them, chosen by a hash
    of the URL.  Without URLs of both kinds the model gives the only verdict seen, or ``allow``.
    """
    looks = with_looks(labelled.select(url_column, "verdict").distinct(), url_column)
    blocked = (F.col("verdict") == "block").cast("double")
    suffixes = looks.groupBy("suffix").agg(
        ((F.sum(blocked) + 0.5) / (F.count("*") + 1)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_count"))
    counts = {row["verdict"]: row["count"] for row in looks.groupBy("verdict").count().collect()}
    model = UrlModel(None, suffixes, next(iter(counts), "allow"))
    if len(counts) < 2:
        return model
    drawn = F.pmod(F.xxhash64(url_column), F.lit(1 << 30)) < int(min(1.0, max_rows / sum(counts.values())) * (1 << 30))
    rows = model.assemble(looks.filter(drawn)).select("features", blocked.alias("label")).coalesce(4).checkpoint()
    trees = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=7).fit(rows)
    return model._replace(trees=trees)


def judge(pages: DataFrame, rules: list[Rule], model: UrlModel, url_column: str = "url") -> DataFrame:
    """``pages`` with a struct column ``judged`` (host, path, rule, verdict).

    The longest rule that fits decides; where none does, rule is null and the model decides.
    """
    columns = [F.col(f"page.{name}").alias(name) for name in pages.columns]
    rows = pages.select(F.struct("*").alias("page"), F.col(url_column).alias("url"))
    looks = with_looks(rows).withColumn("rule", first_rule(rules, F.col("host"), F.col("path")))
    if model.trees:
        looks = model.trees.transform(model.assemble(looks))
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        guess = F.lit(model.only)
    return looks.select(*columns, F.struct(
        "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", guess).alias("verdict")).alias("judged"))


def labels_from_rules(pages: DataFrame, rules: list[Rule], url_column: str = "url") -> DataFrame:
    """(url, verdict) of the pages that a rule decides, to train the model for the others."""
    verdict = first_rule(rules, host_of(url_column), path_of(url_column))["verdict"]
    return pages.select(url_column, verdict.alias("verdict")).filter("verdict IS NOT NULL")
