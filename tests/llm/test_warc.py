"""Archives written and read back, and the merge of sorted runs."""

import gzip
import hashlib
import random

import pytest

from railyard.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark, scratch):
    long_page = "<p>é</p>" * 200
    tricky = "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 50
    rows = [
        (1, "http://b.a/x", long_page), (5, "http://b.a/x", long_page), (3, None, long_page), (9, "http://a/\r\nX: y", tricky),
        (2, "http://a/", "short"), (4, "http://a/", "short"), (6, "", None), (7, "http://a/", ""), (None, "http://z/", "no id"),
        (8, "http://c/", "x" * 3_000_000), (5, "http://b.a/x", long_page),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    warc.write_archives(pages, f"{scratch}/warc")
    got = warc.capture_histories(spark, f"{scratch}/warc", range_captures=3).orderBy("key_range", "position").collect()
    assert len(got) == len(rows)
    texts = {p: (html or "").encode() for p, _, html in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha1(texts[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 3) else ("response", None))
    keys = [warc.sort_key(r) for r in got]
    assert keys == sorted(keys)
    warc.write_archives(pages.limit(0), f"{scratch}/empty")
    assert warc.capture_histories(spark, f"{scratch}/empty").count() == 0


def test_damaged_records_are_errors():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: d\r\nWARC-Payload-Digest: sha1:0\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\nL: 1\r\n\r\nx\r\n\r\n"
    for content in (record, record[:-9], gzip.compress(record), b"junk\r\n"):
        with pytest.raises(ValueError):
            list(warc.read_records(content))


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8, 13])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    data = [sorted([(rng.choice("abc"), "t", rng.choice([None, 1, 2, 3]), r) for _ in range(rng.randrange(9))], key=warc.sort_key) for r in range(runs)]
    merged = list(warc.merge_runs(data))
    assert [warc.sort_key(c) for c in merged] == sorted(warc.sort_key(c) for run in data for c in run)
    assert sorted(map(str, merged)) == sorted(str(c) for run in data for c in run)
