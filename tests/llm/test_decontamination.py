"""Benchmark items in documents against a search of every item in every window of words."""

import random

from railyard.llm import decontamination as dc


def prose(rng: random.Random, n: int) -> str:
    words = [rng.choice(["the", "of", "and", "to", f"word{rng.randrange(3000)}"]) for _ in range(n)]
    return " ".join(w + "." * (i % 11 == 10) for i, w in enumerate(words))


def plain_leak(text: str, item: str) -> bool:
    question, answer = dc.question_and_answer(item)
    words, size = dc._words(text.lower()), len(question) + len(answer)
    wanted = dc.shingles(question)
    for i in range(max(1, len(words) - size + 1)):
        passage = words[i : i + size]
        seen = wanted & {tuple(passage[j : j + 5]) for j in range(len(passage))}
        if len(seen) >= 0.8 * len(wanted) and len(set(answer) & set(passage)) >= 0.8 * len(set(answer)):
            return True
    return False


def test_every_leak_is_found(spark):
    rng = random.Random(11)
    items = [(f"i{i}", prose(rng, rng.randrange(15, 60)), i) for i in range(16)]
    rows = []
    for i in range(150):
        text = prose(rng, rng.randrange(0, 250))
        if i % 3 == 0:
            words = rng.choice(items)[1].split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
            cut = len(text) // 2
            text = f"{text[:cut]} {' '.join(words).upper()} {text[cut:]}"
        rows.append((i, text, "x"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id string, text string, question int")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(documents, benchmark).collect()}
    expected = {(i, item) for i, text, _ in rows for item, words, _ in items if plain_leak(text, words)}
    assert len(expected) > 12
    assert found >= expected
    texts, words = {i: dc._words(text.lower()) for i, text, _ in rows}, {item: text for item, text, _ in items}
    for i, item in found - expected:  # spread over a little more than the item's own length
        question, answer = dc.question_and_answer(words[item])
        assert len(dc.shingles(question) & dc.shingles(texts[i])) >= 0.8 * len(dc.shingles(question))
        assert len(set(answer) & set(texts[i])) >= 0.8 * len(set(answer))
    kept = dc.drop_leaking(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows} - {i for i, _ in found}
    parts = documents.select("doc_id", dc.benchmark_leaks(benchmark, index_items=5)("text").alias("leaks"))
    assert {(r.doc_id, leak.item_id) for r in parts.collect() for leak in r.leaks} >= expected


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None), (None, ""), (2, "One two three."), (2, "One two three."), (3, "w " * 400_000)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three"), (8, None), (9, " ?! "), (None, "four five")], "item_id int, text string")
    assert [tuple(r) for r in dc.find_leaks(documents, items).collect()] == [(2, 7, 1.0, 1.0)] * 2
    assert dc.find_leaks(documents, items.limit(0)).count() == 0
    assert dc.drop_leaking(documents, items.limit(0)).count() == 5
    assert dc.find_leaks(documents.limit(0), items).count() == 0
