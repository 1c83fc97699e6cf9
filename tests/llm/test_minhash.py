"""MinHash near-duplicate groups against brute force over all pairs."""

import random

import numpy as np

from railyard.llm import minhash


def plain_sets(texts: list[str | None], width: int = 3) -> list[set]:
    words = [(t or "").encode().lower().split() for t in texts]
    return [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]


def plain_groups(sets: list[set], percent: int) -> list[int]:
    group = list(range(len(sets)))
    near = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    changed = True
    while changed:
        changed = False
        for i, j in near:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return group


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(1000)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, monkeypatch):
    """Groups whose members are often linked only through others, in blocks smaller than a bucket."""
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 20)
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "Two words", "two WORDS", "Été x", "été x", "a b c", "A b C"]
    for size, copies in ((12, 20), (60, 60), (200, 120)):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(size // 20 + 2)) for _ in range(copies)]
    texts += [" ".join(f"v{rng.randrange(900)}" for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    sets = plain_sets(texts)
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string, keys string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(documents).collect()}
    groups = plain_groups(sets, 85)
    assert got == {i: (len(s), groups[i], groups[i] == i) for i, s in enumerate(sets)}
    assert max(map(groups.count, groups)) > 20


def test_sketches_agree_as_often_as_sets(spark):
    """Short sets too, whose bins are mostly borrowed."""
    rng = np.random.default_rng(6)
    for size in (20, 2000):
        agree = []
        for _ in range(200):
            common, own = rng.integers(1 << 63, size=size, dtype=np.uint64), rng.integers(1 << 63, size=(2, size // 4), dtype=np.uint64)
            a, b = (minhash.bin_values(np.sort(np.concatenate([common, o]) * 2)) for o in own)
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - size / (size + size // 4 * 2)) < 0.03


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    long_text = " ".join(map(str, range(200_000)))
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "e f g"), (None, None), (9, long_text), (8, long_text + " end")]
    got = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()]
    expected = [(3, 3, True), (3, 3, True), (8, 8, True), (9, 8, False), (None, 3, False), (None, None, True), (None, None, True)]
    assert sorted(got, key=str) == expected
