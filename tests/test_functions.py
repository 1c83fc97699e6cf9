"""Column functions against plain-Python statements of the same rules, on many random inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
import zoneinfo

from pyspark.sql import functions as F

from railyard.functions import columns as C
from railyard.operators import archives as ar

ALPHABET = ["a", "B", " ", "-", " - ", "–", "é", "/", ".txt", ".", "0", "7", ":", "\t", "", "txt"]


def _random_texts(n, seed):
    rng = random.Random(seed)
    out = [None, "", " - ", "a - b - c", "Loop", "x -y", "a  -  b"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))))
    return out


def _split_part(text, n):
    if text is None:
        return None
    parts = text.split(" - ")
    return parts[n - 1] if n <= len(parts) else ""


def test_terminals_match_python_split(spark):
    texts = _random_texts(400, 1)
    df = spark.createDataFrame([(t,) for t in texts], "name string")
    got = [tuple(r) for r in df.select("name", *C.split_terminals("name")).collect()]
    assert got == [(t, _split_part(t, 1), _split_part(t, 2)) for t in texts]


def test_table_names_match_python_rule(spark):
    texts = [t for t in _random_texts(400, 2) if t is not None]
    df = spark.createDataFrame([(t,) for t in texts], "member string")
    got = [r.t for r in df.select(C.table_name_from_path("member").alias("t")).collect()]
    assert got == [ar.member_table_name(t) for t in texts]


def _clock(text):
    m = re.fullmatch(r"(\d{1,6}):(\d\d):(\d\d)", text) if text is not None else None
    return None if m is None else int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3])


def test_clock_seconds(spark):
    rng = random.Random(3)
    texts = [None, "", "08:15:00", "25:10:00", "8:05:09", "24:00:00", "08:15", "08:15:00 ", "x8:15:00", "123:45:67"]
    for _ in range(300):
        texts.append(f"{rng.randint(0, 40)}:{rng.randint(0, 99):0{rng.choice([1, 2])}d}:{rng.randint(0, 99):02d}")
    df = spark.createDataFrame([(t,) for t in texts], "clock string")
    got = [r.s for r in df.select(C.clock_seconds("clock").alias("s")).collect()]
    assert got == [_clock(t) for t in texts]


def test_typed_cells(spark):
    cells = [None, "", "0", "-12", "007", "1.5", "-.5", "1.", ".", "-", "12F", "1e5", "true", "false", "True",
             "99999999999999999999", " 1", "1 "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(
        ar.typed_cell(F.col("c"), "bigint").alias("i"), ar.typed_cell(F.col("c"), "double").alias("d"),
        ar.typed_cell(F.col("c"), "boolean").alias("b"),
    ).collect()

    def as_int(c):
        return int(c) if c is not None and re.fullmatch(r"-?[0-9]+", c) and abs(int(c)) < 2 ** 63 else None

    def as_double(c):
        return float(c) if c is not None and re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", c) else None

    def as_bool(c):
        return {"true": True, "false": False}.get(c)

    assert [(r.i, r.d, r.b) for r in got] == [(as_int(c), as_double(c), as_bool(c)) for c in cells]


def test_local_day_and_hour_follow_the_zone(spark):
    zone = zoneinfo.ZoneInfo("Europe/Paris")
    rng = random.Random(4)
    instants = [dt.datetime(2026, 3, 29, 0, 59, tzinfo=dt.timezone.utc), dt.datetime(2026, 10, 25, 1, 0, tzinfo=dt.timezone.utc)]
    for _ in range(200):
        instants.append(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.randint(0, 365 * 86400)))
    df = spark.createDataFrame([(i, i.replace(tzinfo=None)) for i in instants], "at timestamp, wall timestamp_ntz")
    got = df.select(C.local_date("at").alias("d"), C.local_hour("wall").alias("h")).collect()
    assert [(r.d, r.h) for r in got] == [(i.astimezone(zone).date(), i.astimezone(zone).hour) for i in instants]


def test_epochs_are_utc_wall_clock(spark):
    rng = random.Random(5)
    epochs = [0, 1785830400, None] + [rng.randint(0, 2 ** 32) for _ in range(100)]
    df = spark.createDataFrame([(e,) for e in epochs], "e bigint")
    got = [r.t for r in df.select(C.epoch_to_timestamp("e").alias("t")).collect()]
    assert got == [None if e is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=e) for e in epochs]
