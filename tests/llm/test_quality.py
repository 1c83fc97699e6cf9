"""Document statistics against plain loops, and monotonic trees on made-up labels."""

import random
import re
from collections import Counter

import numpy as np

from railyard.llm import quality


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_loops():
    rng = random.Random(6)
    texts = ["", " \n\t ", "a\u00a0b\u2003c \x1c d", "x " * 30, "é|é\r\n" * 12, "one two"]
    for _ in range(300):
        texts.append("".join(rng.choice(["a", "b", "É", "$$"]) + rng.choice("  \n\t ") for _ in range(rng.randrange(60))))
    for text in texts:
        assert quality.document_statistics(text)[:5] == plain_statistics(text)


def test_trees_follow_the_constraints_and_learn():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    good = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * rng.standard_normal(3000) < 0.6).astype(float)
    forest = quality.fit_forest(x[:2000], good[:2000], [-1, 0, 1])
    assert ((forest.margin(x[2000:]) > 0) == good[2000:]).mean() > 0.88
    line = np.linspace(0, 1, 200)
    for other in rng.random((20, 3)):
        for column, direction in ((0, -1), (2, 1)):
            probe = np.tile(other, (200, 1))
            probe[:, column] = line
            assert (direction * np.diff(forest.margin(probe)) >= -1e-12).all()


def test_verdicts_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{rng.randrange(500)}{'###' * (i % 2)}" for _ in range(60)), "x") for i in range(200)]
    rows += [(200, None, "x"), (None, "", "x"), (201, "short text", "x"), (202, "again " * 200_000, "x"), (0, rows[0][1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = quality.judge_quality(documents, labels).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] == (i % 2 == 0) for i in range(200))
    assert not any(kept[i] for i in (200, None, 201, 202))
    unlabelled = quality.judge_quality(documents, labels.limit(0)).collect()
    assert {r.kept for r in unlabelled if r.doc_id is not None and r.doc_id < 200} == {True}
    assert quality.judge_quality(documents.limit(0), labels).count() == 0
