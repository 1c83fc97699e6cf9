"""Periodic runs: stretches of text in which the same words come round again and again.

A run of period q matches itself q words before, so it lies on the diagonal of lag q. The
words are read in order, and every active lag counts how long its match has lasted; a lag
whose match ends is a run if the match was long enough. Lags are opened by earlier
occurrences only where they can matter: a run whose period has k to 2k - 1 words repeats
groups of k words, and one of these groups has no occurrence less than k words before. Text
that does not repeat opens no lags and is never walked through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Least words of a run; a run also holds its period twice at least.
LEAST_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """One number per distinct word."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def lag_openings(word: np.ndarray) -> dict[int, list[int]]:
    """Word positions at which a run may be under way, each with the lags to follow from there.

    ``group`` numbers the k words that end at each position, for k = 1, 2, 4 and so on.
    """
    found: dict[int, list[int]] = {}
    group, k = word, 1
    while 2 * k <= len(word):
        order = np.argsort(group, kind="stable")
        ranked = group[order]
        same = ranked[1:] == ranked[:-1]
        if not same.any():
            break
        at = np.flatnonzero(same & (order[1:] - order[:-1] >= k)) + 1
        back = 1
        while len(at):
            at = at[at >= back]
            lag = order[at] - order[at - back]
            near = (ranked[at] == ranked[at - back]) & (lag < 2 * k)
            at = at[near]
            for position, distance in zip((order[at] + k - 1).tolist(), lag[near].tolist()):
                found.setdefault(position, []).append(distance)
            back += 1
        number = np.empty(len(group), np.int64)
        number[order] = np.concatenate([[0], np.cumsum(~same)])
        group = number[:-k] * len(word) + number[k:]
        k *= 2
    return found


def periodic_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``least`` words, in order."""
    number = word_numbers(words)
    openings = lag_openings(number)
    if not openings:
        return []
    word, size = number.tolist(), len(words)
    matched: dict[int, int] = {}
    runs: dict[tuple[int, int], int] = {}
    waiting = sorted(openings, reverse=True)
    at = 0
    while matched or waiting:
        if not matched:
            at = waiting[-1]
        for lag in [lag for lag in matched if at == size or word[at] != word[at - lag]]:
            length = matched.pop(lag) + lag
            if length >= max(least, 2 * lag):
                stretch = at - length, length
                runs[stretch] = min(lag, runs.get(stretch, lag))
        for lag in matched:
            matched[lag] += 1
        if waiting and waiting[-1] == at:
            for lag in openings[waiting.pop()]:
                if lag not in matched:
                    start = at
                    while start > lag and word[start - 1] == word[start - 1 - lag]:
                        start -= 1
                    matched[lag] = at - start + 1
        at += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that lie in no run beyond its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def runs_of_text(text: Column, least: int = LEAST_WORDS) -> Column:
    """``(runs, collapsed)`` of a text column: its runs, and its words without their repeats."""

    @pandas_udf(f"runs {RUNS}, collapsed string")
    def of(texts: pd.Series) -> pd.DataFrame:
        found, collapsed = [], []
        for text in texts:
            words = (text or b"").split()
            runs = periodic_runs(words, least)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            collapsed.append(b" ".join(without_repeats(words, runs) if runs else words).decode("utf-8", "replace"))
        return pd.DataFrame({"runs": found, "collapsed": collapsed})

    return of(text.cast("binary"))


def find_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every document, one row per input row.

    A run is a stretch of at least ``least`` words, and of two periods, that no neighbouring
    word extends; its period is the least one. ``runs`` lists them by start, then length, with
    words numbered from 0. ``collapsed`` joins the words outside the repeats by one space.
    Null and empty texts have no runs and an empty ``collapsed``. Words are compared byte for
    byte. Other columns are ignored.
    """
    return documents.select("doc_id", runs_of_text(F.col("text"), least).alias("r")).select("doc_id", "r.*")


def run_report(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and checksums of runs and collapsed text per document."""
    by_period = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    lines = F.transform(by_period, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(ranked)["run"]
    return find_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(longest[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * longest["length"] / longest["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

