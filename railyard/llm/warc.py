"""Web archives of pages, and one ordered index over all of them.

Pages are written as WARC files by Spark's text writer, whose commit protocol survives lost
executors. A repeated payload is stored once; the other captures revisit it. Reading gives
each file's captures as a sorted run. The runs are cut at common keys, and the pieces of each
key range are merged by a loser tree into capture histories in order of address and time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.common import stored, table
from railyard.session import fresh_root

# Payloads of fewer bytes are stored again each time.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
RANGE_CAPTURES = 50_000
SAMPLED_KEYS = 10_000

CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long"
)


def _header(name: str, value: Column) -> Column:
    """A header line; empty for a null. Line breaks in the value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured_at: str | None = None) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files.

    The payload is the html in UTF-8, empty for a null. Of records with equal payloads of at
    least 1,000 bytes the one with the largest page_id is the response, and the others
    revisit it. ``captured_at`` names a timestamp column; without one, all records carry the
    time of the run. Other columns are ignored.
    """
    time = F.col(captured_at) if captured_at else F.current_timestamp()
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload"),
        F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
    ).withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    repeated = (
        rows.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    revisit = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n")
    )
    block = F.concat("http", F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    profile = F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", _page_urn(F.col("page_id"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.col("time")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", profile),
        _header("WARC-Refers-To", F.when(F.col("revisit"), _page_urn(F.col("response")))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block, F.lit("\r\n\r"),  # the writer ends each record with a line feed
    )
    (
        rows.join(repeated, "digest", "left").withColumn("revisit", revisit).withColumn("http", http)
        .select(record.alias("record"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").option("lineSep", "\n").text(path)
    )


def _headers(file) -> dict[str, str]:
    headers = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name.lower()] = value
    return headers


def _page_id(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn else None


def url_key(url: str | None) -> str:
    """Sort key of an address: host names from the right, then the rest without a fragment."""
    rest = (url or "").partition("://")[2].partition("#")[0]
    end = min((i for c in "/?" if (i := rest.find(c)) >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def read_records(content: bytes) -> Iterator[tuple]:
    """The captures of one WARC file, plain or gzipped, as CAPTURE tuples.

    Payloads are read in full; one that does not match its digest or length is an error.
    """
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 18)
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = _headers(file)
        length = int(headers["content-length"])
        block = file.read(length)
        if len(block) < length or file.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b": ")[2])
        digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {headers.get('warc-record-id')} does not match its digest")
        url = headers.get("warc-target-uri")
        yield (
            url_key(url), headers["warc-date"], _page_id(headers.get("warc-record-id")), url, kind, size, digest,
            _page_id(headers.get("warc-refers-to")),
        )


def sort_key(capture: tuple) -> tuple:
    """Address, time and page_id, null ids first."""
    key, time, page_id = capture[:3]
    return key, time, page_id is not None, page_id or 0


def _read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            run = pd.DataFrame(sorted(read_records(content), key=sort_key), columns=CAPTURE_COLUMNS)
            yield run.astype({"page_id": "Int64", "refers_to": "Int64"}).assign(run=path, place=range(len(run)))


CAPTURE_COLUMNS = [field.split()[0] for field in CAPTURE.split(", ")]


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """All captures of sorted runs in order, by a loser tree.

    Each inner node keeps the run that lost there. When a capture leaves, only the matches
    between its run's leaf and the top are played again.
    """
    sources = [iter(run) for run in runs]
    losers: list[int | None] = [None] * len(runs)
    heads: list[tuple] = [()] * len(runs)

    def advance(run: int) -> int | None:
        capture = next(sources[run], None)
        heads[run] = (capture is None, sort_key(capture) if capture else (), run, capture)
        node, winner = (run + len(runs)) // 2, run
        while node:
            if losers[node] is None:
                losers[node] = winner
                return None
            if heads[losers[node]][:3] < heads[winner][:3]:
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = None
    for run in range(len(runs)):
        winner = advance(run)
    while winner is not None and not heads[winner][0]:
        yield heads[winner][3]
        winner = advance(winner)


def _merge_range(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.astype({"page_id": object, "refers_to": object}).sort_values(["run", "place"])
    pieces = pieces.where(pieces.notna(), None)
    runs = [piece[CAPTURE_COLUMNS].itertuples(index=False, name=None) for _, piece in pieces.groupby("run", sort=False)]
    merged = pd.DataFrame(list(merge_runs(runs)), columns=CAPTURE_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})
    return merged.assign(key_range=pieces["key_range"].iloc[0], position=range(len(merged)))


def capture_histories(spark: SparkSession, path: str, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """Every capture of the archives under ``path``, ordered by ``key_range`` and ``position``.

    The order is by address key, time and page_id over all files. Key ranges are set by a
    sample of captures and hold about ``range_captures`` each; the captures of one address
    may fill several.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInPandas(_read_runs, f"{CAPTURE}, run string, place long"), "capture-runs")
    ranges = max(1, -(-runs.count() // range_captures))
    sample = runs.select("url_key", "captured_at", "page_id").orderBy(F.xxhash64("url_key", "page_id")).limit(SAMPLED_KEYS)
    keys = sorted(sort_key(row) for row in sample.collect())
    cuts = [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["page_id"].astype(object).where(batch["page_id"].notna(), None)
            rows = zip(batch["url_key"], batch["captured_at"], ids)
            yield batch.assign(key_range=[bisect_right(cuts, sort_key(row)) for row in rows])

    pieces = runs.mapInPandas(cut, f"{CAPTURE}, run string, place long, key_range int")
    return pieces.groupBy("key_range").applyInPandas(_merge_range, f"{CAPTURE}, key_range int, position long")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and return their ordered capture histories."""
    path = fresh_root(spark, "warc")
    write_archives(table(spark, root, "pages"), path)
    return capture_histories(spark, path)
