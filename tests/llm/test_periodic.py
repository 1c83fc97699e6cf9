"""Periodic runs against a search over every lag."""

import hashlib
import random

from railyard.llm import periodic


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(lag, len(words) + 1):
            if i < len(words) and words[i] == words[i - lag]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + lag
                if length >= max(least, 2 * lag):
                    found.setdefault((start - lag, length), lag)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating_words(rng: random.Random) -> list[bytes]:
    words = [b"%d" % rng.randrange(rng.choice([2, 3, 20])) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(3) if len(words) > 10 else 0):
        start = rng.randrange(len(words))
        period = rng.randrange(1, (len(words) - start) // 2 + 2)
        for i in range(start, rng.randrange(start, len(words))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_search_over_all_lags():
    rng = random.Random(8)
    for _ in range(5000):
        words, least = repeating_words(rng), rng.choice([1, 4, 12])
        assert periodic.periodic_runs(words, least) == plain_runs(words, least)


def test_long_texts_stay_cheap():
    assert periodic.periodic_runs([b"w"] * 300_000) == [(0, 300_000, 1)]
    period = [b"%d" % i for i in range(5000)]
    assert periodic.periodic_runs([b"x", *period * 20]) == [(1, 100_000, 5000)]


def test_report(spark):
    rng = random.Random(9)
    texts = {i: " \n".join(w.decode() for w in repeating_words(rng)) for i in range(100)}
    texts |= {100: None, 101: "", 102: "\t ", 103: "é " * 12, 104: "a b " * 12}
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "w " * 200_000, "x")], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic.run_report(documents).collect()}
    assert (got[None].n_runs, got[None].length) == (1, 200_000)
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = sorted(plain_runs(words, 12), key=lambda r: (r[0], r[2]))
        start, length, period = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None,) * 3
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        collapsed = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        exponent = 1000 * length // period if runs else None
        expected = i, len(runs), start, length, period, exponent, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()
        assert tuple(got[i]) == expected
    assert periodic.run_report(documents.limit(0)).count() == 0
