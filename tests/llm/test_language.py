"""Fused evidence on pages whose parts contradict each other."""

import random

from railyard.llm import language

WORDS = {
    "en": "the and of to with from this that house water people never again through".split(),
    "fr": "le la les des une pour dans avec maison eau jamais encore travers personne".split(),
    "de": "der die das und nicht mit haus wasser niemals wieder durch menschen eine auch".split(),
}


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_of_pages(spark):
    rng = random.Random(9)
    documents = spark.createDataFrame([(lang, prose(rng, lang, 200)) for lang in WORDS for _ in range(20)] + [(None, "x"), ("en", None)], "lang string, text string")
    truth, rows = {}, []
    for i in range(400):
        lang = truth[i] = rng.choice(list(WORDS))
        declared = lang if rng.random() < 0.9 else "en"
        text = prose(rng, lang, rng.choice([0, 1, 40]))
        rows.append((i, f"http://{lang}{rng.randrange(3)}.host.com/{lang if i % 4 else 'page'}/1", f'<HTML lang="{declared}"><script>the and of</script><p>{text}</p>', "x"))
    rows += [(1000, None, None, "x"), (None, "", "", "x"), (1001, "http://fr1.host.com/", None, "x"), (1002, "x", "<b>wasser</b>" * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang string")
    got = {r.page_id: r for r in language.identify_languages(pages, documents).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].language == lang for i, lang in truth.items()) >= 0.97 * len(truth)
    assert got[1001].language == "fr"
    assert got[1002].language == "de"
    assert got[1000].declared is None and got[1000].suffix is None
    assert language.identify_languages(pages.limit(0), documents).count() == 0
    assert {r.language for r in language.identify_languages(pages, documents.limit(0)).collect()} == {None}


def test_pages_without_text_count_for_nothing(spark):
    """Blank pages say nothing about their host, its other pages or themselves."""
    rng = random.Random(4)
    documents = spark.createDataFrame([(lang, prose(rng, lang, 200)) for lang in WORDS for _ in range(5)], "lang string, text string")
    blank = [(i, "http://quiet.example/", html) for i, html in enumerate([None, "", "<p> 12 </p>"] * 10)]
    rows = blank + [(100, "http://quiet.example/a", f"<p>{prose(rng, 'fr', 40)}</p>")]
    schema = "page_id long, url string, html string"
    got = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(rows, schema), documents).collect()}
    assert {got[i].text_language for i, *_ in blank} == {None}
    assert {got[i].language for i in got} == {"fr"}
    alone = language.identify_languages(spark.createDataFrame(blank, schema), documents).collect()
    assert {r.language for r in alone} == {None}
