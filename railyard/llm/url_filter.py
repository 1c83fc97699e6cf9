"""Allowing or blocking pages by their address alone.

Rules name hosts and paths; addresses without a rule are judged by a logistic regression on
hashed character n-grams of host and path, trained from a small table of labelled addresses.
Everything runs in Spark's own functions and its DataFrame-based machine learning.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
HASHED_FEATURES = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty for a null or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as ``example.org/fr/``. It fits the host
    and its subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _featurized(pages: DataFrame) -> DataFrame:
    """Pages with the hashed character n-grams of host and path; the host's letters are marked."""
    host = F.transform(F.split("host", ""), lambda c: F.concat(F.lit("host:"), c))
    letters = F.concat(F.array(F.lit("^")), host, F.split("path", ""), F.array(F.lit("$")))
    pages = pages.withColumn("letters", letters)
    for n in NGRAMS:
        pages = NGram(n=n, inputCol="letters", outputCol=f"ngrams{n}").transform(pages)
    ngrams = [f"ngrams{n}" for n in NGRAMS]
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True)
    return hashing.transform(pages.withColumn("ngrams", F.concat(*ngrams))).drop("letters", "ngrams", *ngrams)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, blocked)`` for every row of ``pages``.

    ``labelled`` holds ``url`` and ``label``, 1 to block; rows with a null label are passed
    over. ``rules`` maps rules to ``allow`` or ``block``. ``verdict`` is the rule's, else
    the model's; ``blocked`` is the model's probability. Null addresses and those without a
    host are judged as empty ones. Without labelled rows of both kinds, addresses without a
    rule are allowed and ``blocked`` is null. Other columns are ignored.
    """

    def parsed(df: DataFrame, *columns) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.select(*columns, host.alias("host"), path.alias("path"))

    judged = parsed(pages, "page_id")
    known = parsed(labelled.where("label is not null"), F.col("label").cast("double").alias("label"))
    if known.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(_featurized(known))
        judged = model.transform(_featurized(judged)).withColumn("blocked", vector_to_array("probability")[1])
    else:
        judged = judged.withColumn("blocked", F.lit(None).cast("double"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None))
    learned = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "blocked")
