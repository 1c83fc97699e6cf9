"""Source targets and systematic sampling against a plain computation."""

import random
from collections import Counter, defaultdict

import pytest

from railyard.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), total_share=1.5, cap=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = total_share * sum(sizes.values()), set(sizes), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > cap * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        source = rng.choice(["a", "b", "b", "b", "b", "é", "Z", None, "zz"])
        rows.append((i, " ".join(["w"] * rng.choice([0, 7, 7, 7, rng.randrange(200)])), source, 1.0))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    mix = mixing.mix_sources(documents).collect()
    sizes, taken = Counter(), defaultdict(int)
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    assert len(mix) == len(rows)
    expected = plain_targets(sizes)
    for r in mix:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 400
    again = mixing.mix_sources(documents.repartition(13)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mix}
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == [*documents.columns, "copy"]
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in mix if r.copies})


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, copy int"
    assert mixing.mixed_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b", "s", 9), (1, "a b", "s", 9), (None, None, None, 9), (2, "", None, 9), (3, "w " * 300_000, "t", 9)]
    documents = spark.createDataFrame(rows, schema)
    mix = mixing.mix_sources(documents).collect()
    assert len(mix) == 5
    assert {r.size for r in mix} == {0, 2, 300_000}
    assert {r.target for r in mix if r.source is None} == {0.0}
    assert mixing.mixed_documents(documents).columns == ["doc_id", "text", "source", "copy"]


def test_rows_without_an_id_of_their_own_stay_apart(spark):
    rows = [(None, f"text {i}", "s") for i in range(40)] + [(7, f"other {i}", "s") for i in range(40)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter((r.doc_id, r.text, r.source) for r in mixed)
    assert set(taken) == set(rows)
    assert set(taken.values()) == {1, 2}
    assert {r.copy for r in mixed} == {1, 2}


def test_texts_are_shuffled_once(spark):
    """The rows that were ranked within their size are joined where they lie."""
    documents = spark.createDataFrame([(i, "a b", "s") for i in range(9)], "doc_id long, text string, source string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    try:
        plan = mixing.mixed_documents(documents)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    joined = plan[plan.index("SortMergeJoin") :]
    assert "Exchange" not in joined[: joined.index("row_number()")]
