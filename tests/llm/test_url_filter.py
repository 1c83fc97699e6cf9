"""Address parsing, rules and the learned verdict. All addresses are made up for the test."""

import random

from railyard.llm import url_filter

RULES = {"net/": "block", "site.net/en/": "allow", "org/fr/": "allow"}


def labelled_urls(rng: random.Random, n: int) -> list[tuple[str, int]]:
    names, bad = ["garden", "library", "school", "museum", "weather"], ["casino", "jackpot", "pills"]
    return [
        (f"https://{rng.choice(bad if i % 3 == 0 else names)}-{rng.randrange(99)}.example.com/{rng.randrange(999)}", int(i % 3 == 0))
        for i in range(n)
    ]


def test_learned_verdicts_on_unseen_urls(spark):
    rng = random.Random(1)
    labelled = spark.createDataFrame(labelled_urls(rng, 150) + [("http://x/", None)], "url string, label int")
    unseen = labelled_urls(rng, 150)
    pages = spark.createDataFrame([(i, u, "x") for i, (u, _) in enumerate(unseen)], "page_id long, url string, label string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled, RULES).collect()}
    right = sum(got[i] == ("block" if bad else "allow") for i, (_, bad) in enumerate(unseen))
    assert right >= 0.95 * len(unseen)


def test_rules_and_odd_addresses(spark):
    urls = {
        "HTTP://A.Site.NET/en/x?q#f": ("a.site.net", "/en/x", "site.net/en/", "allow"),
        "http://mysite.net/en/": ("mysite.net", "/en/", "net/", "block"),
        "http://site.net": ("site.net", "", None, "allow"),
        "x://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        "a://b?c://d/e": ("b", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://long.net/" + "a" * 50_000: ("long.net", "/" + "a" * 50_000, "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for labels in ([], labelled_urls(random.Random(3), 60)):
        labelled = spark.createDataFrame(labels, "url string, label int")
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, labelled, RULES).collect()}
        for i, expected in enumerate(urls.values()):
            assert got[i][:3] == expected[:3]
            if expected[2] or not labels:
                assert got[i] == expected
    assert url_filter.judge_urls(pages.limit(0), labelled, RULES).count() == 0
