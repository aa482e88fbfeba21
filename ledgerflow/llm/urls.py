"""URL filtering: rules first, then gradient-boosted trees on lexical features.

A rule allows or blocks a host with all its subdomains, below a path.  URLs
that no rule fits are judged by trees trained from labelled URLs, on features
of the address alone: lengths, depth, share of digits, entropy, parameters and
how often URLs under the same domain ending were blocked in training.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both are empty for a NULL URL or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "host": _lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)),
        "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):  # longer ones are asked first
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith(
            "path", F.lit(rule.path))
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "rule_verdict": verdict})


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits, from the runs of equal ones in sorted order."""
    signs = F.array_sort(F.filter(F.split(text, ""), lambda c: c != ""))
    n = F.greatest(F.size(signs), F.lit(1)).cast("double")
    start = F.struct(F.lit("").alias("sign"), F.lit(1.0).alias("run"), F.lit(0.0).alias("total"))

    def total(state: Column) -> Column:
        return state["total"] + state["run"] * F.log2(state["run"])

    def count(state: Column, sign: Column) -> Column:
        same = state["sign"] == sign
        return F.struct(sign.alias("sign"), F.when(same, state["run"] + 1).otherwise(1.0).alias("run"),
                        F.when(same, state["total"]).otherwise(total(state)).alias("total"))

    return F.log2(n) - F.aggregate(signs, start, count, total) / n


def _ending() -> Column:
    return F.substring_index("host", ".", -1)


FEATURES = {
    "host_length": lambda: F.length("host"),
    "path_length": lambda: F.length("path"),
    "url_length": lambda: F.length(F.coalesce("url", F.lit(""))),
    "labels": lambda: F.regexp_count("host", F.lit(r"\.")),
    "depth": lambda: F.regexp_count("path", F.lit("/")),
    "digits": lambda: F.regexp_count("url", F.lit("[0-9]")) / F.greatest(F.length("url"), F.lit(1)),
    "hyphens": lambda: F.regexp_count("host", F.lit("-")),
    "parameters": lambda: F.regexp_count("url", F.lit("[?&][^=&#]+=")),
    "secure": lambda: F.startswith("url", F.lit("https://")).cast("int"),
    "host_entropy": lambda: _entropy(F.col("host")),
    "path_entropy": lambda: _entropy(F.col("path")),
}


def with_features(pages: DataFrame, endings: DataFrame) -> DataFrame:
    """Adds the vector ``url_features``; ``endings`` has the blocked ``share`` of each known domain ``ending``."""
    known = endings.select(F.col("ending").alias("_known"), F.col("share").alias("_share"))
    named = {f"_{n}": F.coalesce(f().cast("double"), F.lit(0.0)) for n, f in FEATURES.items()}
    named["_ending"] = F.coalesce("_share", F.lit(0.5))
    rows = pages.join(F.broadcast(known), _ending() == F.col("_known"), "left").withColumns(named).drop("_known", "_share")
    return VectorAssembler(inputCols=list(named), outputCol="url_features").transform(rows).drop(*named)


class UrlModel(NamedTuple):
    #: The blocked ``share`` of each domain ``ending`` in the training rows; None without trees.
    endings: DataFrame | None
    trees: GBTClassificationModel | None
    #: The verdict when all labelled URLs agree, or there are none.
    constant: str


def train(spark: SparkSession, labelled: DataFrame, max_rows: int = 20_000, trees: int = 10,
          depth: int = 4) -> UrlModel:
    """Fit the trees on URLs with a ``verdict`` (allow or block), ``host`` and ``path``.

    ``max_rows`` bounds the rows used, the ones whose URL hashes lowest.
    """
    rows = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label"))
    sample = stored(spark, rows.orderBy(F.xxhash64("url"), "url").limit(max_rows), "labelled-urls")
    total, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocked in (0, total):
        return UrlModel(None, None, BLOCK if blocked else ALLOW)
    endings = stored(spark, sample.groupBy(_ending().alias("ending")).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("share")), "domain-endings")
    classifier = GBTClassifier(featuresCol="url_features", maxIter=trees, maxDepth=depth, seed=1)
    model = classifier.fit(with_features(sample, endings).select("url_features", "label").coalesce(1))
    return UrlModel(endings, model, ALLOW)


def judge(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Adds ``host path rule verdict`` and ``block_score``; a rule's verdict goes before the model's.

    Only ``url`` is looked at; columns that already have one of these names
    are replaced.  A NULL URL or one without a host fits no rule.
    """
    ruled = with_rule(with_host_and_path(pages.drop("rule", "verdict", "block_score")), rules)
    if model.trees is None:
        scored = ruled.withColumn("block_score", F.lit(float(model.constant == BLOCK)))
    else:
        trees = model.trees.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_chance")
        scored = trees.transform(with_features(ruled, model.endings)).withColumn(
            "block_score", vector_to_array("_chance")[1]).drop("_chance", "url_features")
    by_model = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("rule_verdict", by_model)).drop("rule_verdict")
