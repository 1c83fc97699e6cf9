"""Restoring disguised words and scoring held-out texts; the insults are made up."""

import random

import numpy as np

from railyard.llm import toxicity

PLAIN = "the garden window little stone letter river morning paper simple middle master winter summer yellow".split()
BAD = ["grumblor", "snivelto", "dolterat"]
DISGUISED = ["grumbl0r", "gruuuumblor", "g.r.u.m.b.l.o.r", "5nivelto", "s n i v e l t o", "d0lt3r@t"]


def texts(rng: random.Random, n: int, bad: list[str], schema_id: int = 0) -> list[tuple]:
    rows = []
    for i in range(n):
        words = [rng.choice(PLAIN) for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(bad)
        rows.append((schema_id + i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_disguised_words_are_found(spark):
    rng = random.Random(3)
    known, unseen = texts(rng, 600, BAD), texts(rng, 300, DISGUISED, 10_000)
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in known + unseen], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known] + [(None, 1), (4, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels).collect()}
    assert all(0 <= s <= 1 for s in score.values())
    assert sum((score[i] >= 0.5) == (y == 1) for i, _, y in unseen) >= 0.95 * len(unseen)
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert kept.count() == sum(s < 0.5 for s in score.values())


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "w " * 300_000), (3, "@@@ $$$$ !!!! " * 50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        scores = [r.score for r in toxicity.score_toxicity(documents, known).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0


def test_every_label_counts(spark, monkeypatch):
    """A made-up insult known from few of many labelled texts; stems are compared in small groups."""
    monkeypatch.setattr(toxicity, "STEMS_AT_ONCE", 7)
    rng = random.Random(8)
    known = [(i, f"{rng.choice(PLAIN)} {rng.choice(PLAIN)} {i}", 0) for i in range(40_000)]
    known += [(50_000 + i, f"{rng.choice(PLAIN)} garden window {'grumblor' if i < 12 else 'snivelto'} {i}", 1) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in known], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known], "doc_id long, toxic int")
    assert toxicity.labelled_texts(documents, labels, "toxic").count() == len(known)
    _, _, index, weights = toxicity.learn_toxicity(documents, labels)
    assert {"^grumblor", "^snivelto"} <= set(index) and len(weights) == len(index) + 1
    assert weights[index["^grumblor"]] > 0


def test_rare_insult_among_many_labels_is_dropped(spark):
    """Ten of 60,000 labelled texts hold the made-up insult; a part of them would not show it."""
    known = [(i, f"{PLAIN[i % 14]} {PLAIN[i % 13]} {i}", 0) for i in range(60_000)]
    known += [(70_000 + i, f"garden grumblor {i}", 1) for i in range(10)]
    unseen = [(80_000, "paper grumblor morning"), (80_001, "paper garden morning")]
    documents = spark.createDataFrame([(i, t) for i, t, *_ in known + unseen], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(documents, labels).where("doc_id >= 70000").collect()}
    assert kept == {80_001}


def test_any_characters_can_be_restored():
    rng = random.Random(1)
    costs = np.random.default_rng(1).random((28, 28, 28))
    for _ in range(5000):
        seen = "".join(rng.choice("aab 1!$.é") for _ in range(rng.randrange(1, 12)))
        word = toxicity.restore_word(seen, costs)
        assert not any(c * 3 in word for c in "abéilsgo")
    assert set(toxicity.restore_word("a a a a a", costs)) == {"a"}


def test_insults_pulled_apart_are_found(spark):
    """White space within made-up insults, also next to single-letter words."""
    rng = random.Random(5)
    known = texts(rng, 600, BAD)
    apart = ["a g r u m b l o r", "t h e l i t t l e s n i v e l t o", "gru mbl or", "sni vel to", "d  o  l  t  e  r  a  t", "dol\tte rat"]
    unseen = [(10_000 + i, f"garden window {bad} paper simple") for i, bad in enumerate(apart)]
    unseen.append((20_000, "t h e l i t t l e garden win dow pap er"))
    documents = spark.createDataFrame([(i, t) for i, t, *_ in known + unseen], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(documents, labels).collect() if r.doc_id >= 10_000}
    assert kept == {20_000}


def test_nothing_is_dropped_without_evidence(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "c d"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1"), labels.where("toxic = 0")):
        assert toxicity.drop_toxic(documents, known).count() == 3
        assert all(r.score < 0.5 for r in toxicity.score_toxicity(documents, known).collect())


def test_long_disguises_are_restored(spark):
    """Made-up insults stretched to 200 characters, or cut into a long and a short piece."""
    rng = random.Random(6)
    known = texts(rng, 600, BAD)
    hidden = ["gr" + "u" * 200 + "mblor", ".".join("snivelto") + "!" * 100, "g" + "-" * 90 + "rumblor", "grumblo r", "s nivelto,", "(dolter at", "d0ltera t"]
    unseen = [(10_000 + i, f"garden window {bad} paper simple") for i, bad in enumerate(hidden)]
    unseen.append((20_000, "garden windo w paper simple " + "q" * 300 + "7" * 300))
    documents = spark.createDataFrame([(i, t) for i, t, *_ in known + unseen], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(documents, labels).collect() if r.doc_id >= 10_000}
    assert kept == {20_000}


def test_only_suspect_places_get_a_closer_look(monkeypatch):
    """The made-up insult is found in every disguise; plain words never reach the lattice."""
    read, stretch = [], toxicity.stretch
    monkeypatch.setattr(toxicity, "stretch", lambda words: read.append(words) or stretch(words))
    index = {"^grumblor": 0, "grum": 1}
    find = toxicity.stem_finder(np.ones((28, 28, 28)), {"grumblor": 5.0}, index)
    assert not find("they went home with them and the rest then came back " * 50) and not read
    for hidden in ("grumblor", "(grumblor!", "grumbl0r", "g r u m b l o r", "gru mbl or", "grumblo r", "g rumblor", "grumbl or"):
        assert find(f"garden {hidden} window")[0] == 1, hidden


def test_only_labelled_texts_are_moved(spark):
    """The labels go to the texts, however large either table is; odd labels of made-up texts included."""
    documents = spark.createDataFrame([(i, f"text {i % 300}") for i in range(1000)] + [(None, "x"), (7, "text 7")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 900, 3)] + [(None, 1), (1, None), (3, 0), (5000, 1)], "doc_id int, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = toxicity.labelled_texts(documents, labels, "toxic")
        rows = sorted(map(tuple, known.collect()))
        assert "SortMergeJoin" not in known._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == sorted({(i % 2, f"text {i % 300}") for i in range(0, 900, 3)} | {(0, "text 3")})


def test_each_text_is_searched_once_to_fit(spark):
    """The regression reads its rows many times, but the search behind them runs once."""
    searched = spark.sparkContext.accumulator(0)

    def search(batches):
        for batch in batches:
            searched.add(len(batch))
            yield batch

    rows = [(i % 2, [0] if i % 2 else [1], [1 + i % 3]) for i in range(60)]
    schema = "label int, stems array<int>, counts array<int>"
    found = spark.createDataFrame(rows, schema).mapInPandas(search, schema)
    weights = toxicity.fit_weights(found, 30, 30, 2)
    assert weights[0] > 0 > weights[1]
    assert searched.value == 60


def test_texts_searched_together_stay_apart():
    """Pieces of the made-up insult at the end of one text and the beginning of the next make no word."""
    index = {"^grumblor": 0, "grum": 1}
    texts = ["garden grumblor", None, "window gru", "mbl or", "", "g r u m", "b l o r", "grumbl", "or gru mbl or", "grumbl0r"]
    alone = toxicity.stem_finder(np.ones((28, 28, 28)), {"grumblor": 5.0}, index)
    together = list(toxicity.stems_finder(np.ones((28, 28, 28)), {"grumblor": 5.0}, index)(texts))
    assert together == [alone(text) for text in texts]
    assert [found[0] for found in together] == [1, 0, 0, 0, 0, 0, 0, 0, 1, 1]


def test_each_text_is_searched_once_to_fit_and_score(spark, monkeypatch):
    """Labelled texts with made-up insults are not searched for stems a second time to be scored."""
    searched, finder = spark.sparkContext.accumulator(0), toxicity.stems_finder

    def counting(*model):
        find = finder(*model)

        def search(texts):
            searched.add(len(texts))
            return find(texts)

        return search

    monkeypatch.setattr(toxicity, "stems_finder", counting)
    known = texts(random.Random(9), 300, BAD)
    documents = spark.createDataFrame([(i, t) for i, t, _ in known] + [(None, None), (7, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(documents, labels).collect()
    assert len(scores) == 302 and sum(r.score >= 0.5 for r in scores) == 100
    assert searched.value == 302


def test_only_promising_stems_are_looked_for_in_clean_texts():
    """A stem that many texts hold can't tell toxic ones; all that can are kept. The insult is made up."""
    bad = {"^grumblor": 40, "grum": 40, "^garden": 50, "gard": 55, "^rare": 2}
    assert toxicity.promising_stems(bad, {"garden": 500, "grumblor": 41}, 100, 900) == {"^grumblor", "grum"}
