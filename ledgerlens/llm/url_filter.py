"""Judges web addresses before their pages are read: by rules where one fits, else by a learned model.

The model is a logistic regression over hashed runs of three to five characters of host and path,
learned from a small table of labelled addresses.  ``url_examples.csv`` beside this module is one, with
made-up addresses; a team adds its own decisions to it or passes another table.
"""

from __future__ import annotations

import csv
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLES = Path(__file__).with_name("url_examples.csv")
RUNS, FEATURES = (3, 4, 5), 2**15


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` for an address, or null.

    A rule is a host and the start of a path, such as ``example.org/news/``; it holds for all subdomains.  Of
    rules of equal length, the one with the longer host comes first.  Meant for up to some hundred rules.
    """
    fits = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits)


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds ``_features`` from ``_host`` and ``_path``; characters of a path differ from those of a host."""
    def characters(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))

    inside = F.transform(characters(F.lower("_path")), lambda c: F.concat(F.lit("/"), c))
    out = urls.withColumn("_characters", F.concat(F.array(F.lit("^")), characters(F.col("_host")), F.array(F.lit("$")), inside))
    for n in RUNS:
        out = NGram(n=n, inputCol="_characters", outputCol=f"_runs{n}").transform(out)
    out = out.withColumn("_runs", F.concat(*[f"_runs{n}" for n in RUNS]))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_runs", outputCol="_features").transform(out)
    return hashed.drop("_characters", "_runs", *[f"_runs{n}" for n in RUNS])


def example_urls(spark: SparkSession, path: str | Path = EXAMPLES) -> DataFrame:
    """A small table of labelled addresses (``url``, ``blocked`` 0 or 1), read by the calling process."""
    with open(path, encoding="utf-8", newline="") as file:
        return spark.createDataFrame([(row["url"], int(row["blocked"])) for row in csv.DictReader(file)], "url string, blocked int")


def fit_url_filter(examples: DataFrame) -> LogisticRegressionModel:
    """Learns from ``examples`` (``url``, ``blocked`` 0 or 1); rows where either is null are left out."""
    # a small table: more tasks would only slow down the many rounds of fitting
    known = examples.dropna(subset=["url", "blocked"]).coalesce(1).select(
        url_host().alias("_host"), url_path().alias("_path"), F.col("blocked").cast("double").alias("_label")
    )
    learner = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", regParam=0.02, maxIter=50
    )
    return learner.fit(_with_features(known))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: LogisticRegressionModel, ident: str = "page_id") -> DataFrame:
    """One row per row of ``pages`` (``ident``, ``url``; other columns are left out): host, path, the ``rule`` that
    fits or null, ``verdict`` (allow or block) and ``score``, the model's probability that the address is unwanted.

    ``rules`` maps rules to verdicts (see ``fitting_rule``).  Where none fits, the model blocks from one half on.
    Null addresses and those without ``://`` have an empty host and path and are judged like any other.
    """
    parts = pages.select(F.col(ident), url_host().alias("_host"), url_path().alias("_path"))
    model = model.copy().setPredictionCol("").setRawPredictionCol("")
    scored = model.transform(_with_features(parts)).withColumn("score", vector_to_array("_probability")[1])
    ruled = scored.withColumn("rule", fitting_rule(rules, F.col("_host"), F.col("_path")))
    known = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(known, F.when(F.col("score") >= 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return ruled.select(ident, F.col("_host").alias("host"), F.col("_path").alias("path"), "rule", verdict.alias("verdict"), "score")
