"""Quality of documents judged by boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and flattened into arrays, so
that a batch of documents is scored with a few array operations per level. More symbols,
repeated lines or repeated words can never raise a score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import stored, table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_DOCUMENTS = 20_000

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_top_word", "n_upper", "n_marks",
)
# Statistics as the trees see them, with the direction in which each may move the score.
FEATURES = {
    "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1, "top_word": -1,
    "word_length": 0, "distinct_words": 0, "upper_case": 0, "marks_per_word": 0, "words_per_line": 0, "log_words": 0,
}


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words stand in windows of words that occur at least twice.

    Windows are compared by a rolling hash first. If two agree, all are compared exactly:
    runs of 1, 2, 4 and 8 words are numbered in turn, each by the two halves it joins.
    """
    count = len(ids) - window + 1
    if count < 2:
        return 0
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = np.zeros(count, np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(0xD1342543DE82EF95) + (mixed[i : i + count] ^ (mixed[i : i + count] >> np.uint64(29)))
    hashes.sort()
    if not (hashes[1:] == hashes[:-1]).any():
        return 0
    runs, width = ids.astype(np.int64), 1
    while width < window:
        _, runs = np.unique(runs[:-width] * (len(ids) + 1) + runs[width:], return_inverse=True)
        width *= 2
    repeated = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:count] += repeated
    edges[window:] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def document_statistics(text: str | None) -> tuple[int, ...]:
    """Values of STATISTICS for one text; all 0 for a null or empty one."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        len(lines),
        len(seen),
        int(np.bincount(ids).max(initial=0)),
        sum(word.isupper() and len(word) > 3 for word in seen),
        sum(map(text.count, ".,!?")),
    )


def statistics(text: Column) -> Column:
    """Struct of the statistics of a text column."""

    @pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([document_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")

    return of(text)


def features(stats: pd.DataFrame) -> np.ndarray:
    """Features of the trees, one row per document, in the order of FEATURES."""
    s = {name: stats[name].to_numpy(np.float64) for name in STATISTICS}
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    return np.column_stack([
        s["n_symbols"] / words, s["n_dup_lines"] / lines, s["n_repeat_words"] / words, s["n_top_word"] / words,
        s["word_chars"] / words, s["n_distinct_words"] / words, s["n_upper"] / np.maximum(s["n_distinct_words"], 1),
        s["n_marks"] / words, words / lines, np.log1p(s["n_words"]),
    ])


class Forest(NamedTuple):
    """Boosted trees as flat node arrays; a leaf leads to itself."""

    start: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality per row; all trees of all rows go down a level at once."""
        node = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[row, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.start + self.value[node].sum(axis=1)


def fit_forest(x: np.ndarray, good: np.ndarray, directions, trees: int = 60, depth: int = 3, rate: float = 0.2,
               bins: int = 64, smoothing: float = 5.0) -> Forest:
    """Gradient-boosted trees for a 0/1 label by Newton steps on binned features.

    ``directions`` gives 1, -1 or 0 per feature. A split on a constrained feature must
    order its sides that way, and their values are kept on either side of the middle in all
    splits below, so every tree, and their sum, is monotonic in that feature.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    margin = np.full(len(x), start)
    nodes: list[list[float]] = []
    roots = []

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        gradient, curvature = g[rows], h[rows]

        def step(g_sum, h_sum):
            return np.clip(g_sum / (h_sum + smoothing), low, high)

        def gain(g_sum, h_sum, value):
            return g_sum * value - 0.5 * (h_sum + smoothing) * value**2

        total_g, total_h = gradient.sum(), curvature.sum()
        value = step(total_g, total_h)
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * value])
        best = (gain(total_g, total_h, value) + 1e-6, None)
        for f, cut in enumerate(cuts) if level else ():
            if not len(cut):
                continue
            left_g = np.cumsum(np.bincount(binned[rows, f], gradient, len(cut) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[rows, f], curvature, len(cut) + 1))[:-1]
            left, right = step(left_g, left_h), step(total_g - left_g, total_h - left_h)
            gains = gain(left_g, left_h, left) + gain(total_g - left_g, total_h - left_h, right)
            gains[directions[f] * (right - left) < 0] = -np.inf
            k = int(np.argmax(gains))
            if gains[k] > best[0]:
                best = (gains[k], (f, k, left[k], right[k]))
        if best[1] is None:
            margin[rows] += rate * value
            return me
        f, k, left, right = best[1]
        middle = (left + right) / 2
        inner = [(low, high), (low, high)]
        if directions[f] > 0:
            inner = [(low, middle), (middle, high)]
        elif directions[f] < 0:
            inner = [(middle, high), (low, middle)]
        goes_left = binned[rows, f] <= k
        nodes[me] = [f, cuts[f][k], grow(rows[goes_left], level - 1, *inner[0]), grow(rows[~goes_left], level - 1, *inner[1]), 0.0]
        return me

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = good - p, p * (1 - p)
        roots.append(grow(np.arange(len(x)), depth, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes, np.float64).T
    return Forest(start, np.array(roots), feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth)


def judge_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns ``doc_id``, the STATISTICS, ``base_failed`` (under 20 words, or over 30 % of the
    words in repeated windows), ``score`` (probability of good quality) and ``kept``: not
    failed, and the score reaches the threshold. ``labels`` holds ``doc_id`` and ``quality``
    (0 or 1); at most ``sample`` labelled documents are learned from. Without labels of both
    kinds the score is 1 and only the base rules decide. Null and empty texts have statistics
    of 0. Other columns are ignored.
    """
    stats = stored(documents.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*"), "document-statistics")
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)
    learned = stats.join(F.broadcast(known), "doc_id").toPandas()
    forest = None
    if learned["good"].nunique() == 2:
        learned = learned.sort_values(list(learned.columns))
        forest = fit_forest(features(learned), learned["good"].to_numpy(np.float64), list(FEATURES.values()))

    @pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-forest.margin(features(rows)))))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = stats.withColumn("score", score(F.struct(*STATISTICS)) if forest else F.lit(1.0))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document of the corpus."""
    return judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))
