"""SimHash fingerprints and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from railyard.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int, int]], radius: int) -> dict[int, int]:
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = " ".join(f"w{rng.randrange(400)}" for _ in range(300))
    texts = [None, "", " \t\n", "one", "Two words", "two WORDS", "É été É", "x y z"]
    for i in range(60):
        words = base.split()
        for _ in range(i % 7):
            words[rng.randrange(300)] = "edited"
        texts.append(" ".join(words))
    texts += [" ".join(f"v{rng.randrange(900)}" for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    groups = plain_groups(prints, 3)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints}
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_dense_shards_are_searched_in_parts(spark):
    """Values crowded around one centre, in parts far smaller than the shard."""
    rng = random.Random(7)
    values = {rng.getrandbits(63)}
    centre = next(iter(values))
    while len(values) < 300:
        values.add(centre ^ sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 5, 9, 14]))))
    values |= {rng.getrandbits(63) for _ in range(100)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(frame, part_size=16)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    expected = plain_groups([(v, v) for v in values], 3)
    assert {v: roots.get(v, v) for v in values} == expected


def test_tree_finds_every_near_pair():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 12, 500).astype(np.uint64))
    shard = np.sort(rng.integers(0, 3, len(values)))
    left, right = simhash.tree_links(values, shard, 2)
    found = {(min(a, b), max(a, b)) for a, b in zip(left.tolist(), right.tolist())}
    expected = {
        (i, j)
        for i in range(len(values))
        for j in range(i + 1, len(values))
        if shard[i] == shard[j] and int(values[i] ^ values[j]).bit_count() <= 2
    }
    assert found == expected


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    long_text = "word " * 200_000
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "e f g"), (9, long_text), (8, long_text)]
    documents = spark.createDataFrame(rows, schema)
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()), key=str)
    assert got == [(3, 3), (3, 3), (8, 8), (9, 8), (None, 3), (None, None)]
    kept = simhash.keep_one_per_group(documents).select(F.col("doc_id")).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [3, 8, None]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    """Unrelated texts under one id all stay; copies without an id go."""
    rows = [(1, "a b c d e", "x"), (1, "f g h i j k", "y"), (1, "f g h i j k", "z"), (None, "l m n o", "x"), (None, "l m n o", "y"), (2, "a b c d e", "x")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, "a b c d e"), (1, "f g h i j k"), (None, "l m n o")]
