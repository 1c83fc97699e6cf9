"""Language of web pages from several kinds of evidence.

The text is compared with letter triples counted over documents of known language. The
language that the markup declares, the language part of the address and the host's other
pages add their own evidence; how far each can be trusted is counted over all pages. Host
priors are smoothed by those of the domain, and these by all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import stored, table

BUCKETS = 1 << 13
# Letter triples overlap, so a long text counts as this many independent ones at most.
EFFECTIVE_TRIPLES = 60
# Pages that a wider prior counts for.
PRIOR_PAGES = 5.0

_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", re.DOTALL | re.IGNORECASE)
_NO_LETTERS = re.compile(r"[\W\d_]+")


def triples(text: str) -> np.ndarray:
    """Hashed letter triples of a text, with one space for all that stands between words."""
    plain = _NO_LETTERS.sub(" ", f" {text.lower()} ")
    point = np.frombuffer(plain.encode("utf-32-le"), np.uint32).astype(np.int64)
    return (point[:-2] * 961 + point[1:-1] * 31 + point[2:]) % BUCKETS


def _count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(triples(text), minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "triple": seen, "n": total[seen]})


def learn_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each triple in each, from all documents.

    Each task sends a row per language and triple that it has seen, 8,192 a language at most.
    """
    known = documents.where("lang is not null and text is not null").select("lang", "text")
    rows = known.mapInPandas(_count_triples, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    counts = rows.toPandas()
    langs = sorted(counts["lang"].unique())
    table_ = np.full((len(langs), BUCKETS), 0.5)
    np.add.at(table_, (counts["lang"].map(langs.index).to_numpy(int), counts["triple"].to_numpy(int)), counts["n"].to_numpy(float))
    return langs, np.log(table_ / table_.sum(axis=1, keepdims=True))


def text_evidence(html: Column, model: np.ndarray) -> Column:
    """Log-likelihood of the visible text per language; equal for pages without letters."""

    @pandas_udf("array<double>")
    def evidence(pages: pd.Series) -> pd.Series:
        def of(page: str | None) -> np.ndarray:
            found = triples(_MARKUP.sub(" ", page or ""))
            if not len(found):
                return np.zeros(len(model))
            return model[:, found].mean(axis=1) * min(len(found), EFFECTIVE_TRIPLES)

        return pd.Series([of(page) for page in pages], dtype=object)

    return evidence(html)


def _counts(langs: list[str]) -> list[Column]:
    return [F.count_if(F.col("guess") == i).cast("double").alias(f"n{i}") for i in range(len(langs))]


def _log_share(columns: list[Column], smoothing: float = 1.0) -> Column:
    """Array of the logarithms of count plus smoothing."""
    return F.array(*(F.log(c + smoothing) for c in columns))


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """``(page_id, language, confidence, text_language, declared, suffix, host)`` of every page.

    ``documents`` gives texts of known ``lang``. ``declared`` is the markup's language,
    ``suffix`` the two-letter first part of the path or else the last of the host name, both
    null when absent; ``text_language`` is what the text alone says, null for pages without
    letters, which also count for no host. Null html and null addresses carry no evidence; if
    nothing sets the languages apart, ``language`` is null. Without any document of known language the languages are
    null. One row is returned per input row; other columns are ignored.
    """
    langs, model = learn_languages(documents)
    if not langs:
        return pages.select("page_id", *(F.lit(None).cast(t).alias(n) for n, t in (
            ("language", "string"), ("confidence", "double"), ("text_language", "string"),
            ("declared", "string"), ("suffix", "string"), ("host", "string"))))
    url = F.coalesce(F.lower("url"), F.lit(""))
    host = F.regexp_extract(url, r"^[^:]*://([^/?#:]*)", 1)

    def present(text: Column) -> Column:
        return F.when(text != "", text)

    declared = F.regexp_extract(F.lower("html"), r"<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    first, last = F.regexp_extract(url, r"://[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1), F.regexp_extract(host, r"\.([a-z]{2})$", 1)
    # Likelihoods are below one, so only a page without letters has evidence 0.
    best = F.array_max("evidence")
    seen = stored(
        pages.select(
            "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
            present(declared).alias("declared"), F.coalesce(present(first), present(last)).alias("suffix"),
            text_evidence(F.col("html"), model).alias("evidence"),
        ).withColumn("guess", F.when(best < 0, F.array_position("evidence", best) - 1)),
        "page-evidence",
    )
    n = range(len(langs))
    total = seen.agg(*_counts(langs)).first()
    overall = [(total[i] + 1) / (sum(total) + len(langs)) for i in n]

    def trust(column: str) -> DataFrame:
        """Per value, how much likelier it is in each language than in all pages together."""
        counted = seen.where(F.col(column).isNotNull()).groupBy(column).agg(*_counts(langs))
        share = [F.log((F.col(f"n{i}") + 0.1) / (total[i] + 0.1 * len(langs))) for i in n]
        return counted.select(F.col(column).alias(f"{column}_value"), F.array(*share).alias(f"{column}_evidence"))

    domains = seen.groupBy("domain").agg(*_counts(langs))
    domains = domains.select("domain", *((F.col(f"n{i}") + PRIOR_PAGES * overall[i]).alias(f"d{i}") for i in n))
    of_domain = sum((F.col(f"d{i}") for i in n), F.lit(0.0))
    hosts = seen.groupBy("host", "domain").agg(*_counts(langs)).join(domains, "domain")
    hosts = hosts.select("host", F.array(*(F.col(f"n{i}") + PRIOR_PAGES * F.col(f"d{i}") / of_domain for i in n)).alias("pages"))

    joined = seen.join(hosts, "host")
    for column in ("declared", "suffix"):
        joined = joined.join(trust(column), F.col(column) == F.col(f"{column}_value"), "left")
    # A page is no evidence for itself: its own guess is taken out of its host's count.
    own = [F.when(F.col("guess") == i, 1.0).otherwise(0.0) for i in n]
    scores = [
        F.col("evidence")[i] + F.log(F.greatest(F.col("pages")[i] - own[i], F.lit(1e-3)))
        + sum((F.coalesce(F.col(f"{c}_evidence")[i], F.lit(0.0)) for c in ("declared", "suffix")), F.lit(0.0))
        for i in n
    ]
    names = F.array(*map(F.lit, langs))
    best = F.array_max("scores")
    weight = F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s - best))
    told = F.when((F.size("scores") == 1) | (F.array_min("scores") < best), F.array_position("scores", best).cast("int") - 1)
    return joined.withColumn("scores", F.array(*scores)).select(
        "page_id", F.get(names, told).alias("language"),
        (1 / weight).alias("confidence"), F.get(names, F.col("guess").cast("int")).alias("text_language"),
        "declared", "suffix", "host",
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, with letter triples learned from the documents."""
    return identify_languages(table(spark, root, "pages"), table(spark, root, "documents"))
