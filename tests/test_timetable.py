"""Archives, CSV parsing, type inference and silver timetable tables.

The archives here are built by the test, with made-up feeds carrying the awkward cases:
byte-order marks, CRLF line ends, quoted commas, doubled quotes and newlines, directory
entries, extra members, columns in another order and a truncated zip.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import duckdb
from pyspark.sql import Row
from pyspark.sql import functions as F

from railyard.operators import archives as ar

TRIPS_A = "﻿trip_id,route_id,service_id,trip_headsign,direction_id\r\n" \
          "007,R1,S1,\"Gare, Nord\",0\r\nT2,R1,S1,\"Say \"\"hi\"\"\",1\r\nT3,R2,,\"two\nlines\",oops\r\n"
TRIPS_B = "route_id,trip_id,direction_id,service_id,trip_headsign\nR9,T9,1,S9,Ouest\nR8,T8,,S8,\"\"\n"
STOP_TIMES = "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n" \
             "007,08:15:00,08:15:00,0001,1\n007,25:10:00,25:11:00,0002,x2\n"
CALENDAR = "service_id,date,exception_type\nS1,20260804,1\nS1,20260805,2\n"
ROUTES = "route_id,agency_id,route_short_name,route_long_name,route_type,route_color\n" \
         "R1,A,1,Alpha - Beta,2,FFFFFF\nR2,A,N,Gamma,oops,\n"


def _zip(members: dict[str, str], directories=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for d in directories:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def _archives(spark):
    first = _zip({"trips.txt": TRIPS_A, "stop_times.txt": STOP_TIMES, "calendar_dates.txt": CALENDAR,
                  "routes.txt": ROUTES, "shapes.txt": "shape_id\nX\n", "trips.csv": TRIPS_A})
    second = _zip({"feed/trips.txt": TRIPS_B}, directories=("feed/",))
    rows = [
        ("raw/2026-08-04/K1_gtfs.zip", first),
        ("raw/2026-08-06/K1_gtfs.zip", second),
        ("raw/2026-08-06/K2_gtfs.zip", first[: len(first) // 2]),
    ]
    return spark.createDataFrame(
        [Row(path=p, fetched_at=dt.datetime(2026, 8, 4, 7), length=len(c), content=bytearray(c)) for p, c in rows]
    )


def test_members_and_tables(spark):
    unzipped = ar.unzip_archives(_archives(spark))
    assert [r.path for r in ar.unreadable_archives(unzipped).collect()] == ["raw/2026-08-06/K2_gtfs.zip"]
    kinds = {(r.member, r.table_name, r.kept) for r in ar.member_tables(ar.members(unzipped)).collect()}
    assert ("feed/trips.txt", "trips", True) in kinds
    assert ("trips.csv", "trips.csv", False) in kinds
    assert ("shapes.txt", "shapes", False) in kinds
    assert not any(m.endswith("/") for m, _, _ in kinds)
    content = {r.member: bytes(r.content) for r in ar.members(unzipped).collect()}
    assert content["trips.txt"] == TRIPS_A.encode("utf-8")


def test_python_and_spark_table_names_agree(spark):
    names = ["a/b/trips.txt", "trips.csv", "stop_times.txt.txt", "TRIPS.TXT", "x/", "agency"]
    got = spark.createDataFrame([(n,) for n in names], "m string").select(
        ar.table_name_from_path("m").alias("t")
    ).collect()
    assert [r.t for r in got] == [ar.member_table_name(n) for n in names]


def test_records_bind_by_name(spark):
    records = ar.parse_records(_archives(spark))
    bound = ar.data_records(records.where(F.col("table_name") == "trips"))
    columns = ar.table_columns("trips", [])
    got = sorted(tuple(r) for r in ar.typed_table(bound, columns).drop("block_id").collect())
    d1, d2 = dt.date(2026, 8, 4), dt.date(2026, 8, 6)
    assert got == sorted([
        (d1, "007", "R1", "S1", "Gare, Nord", 0),
        (d1, "T2", "R1", "S1", 'Say "hi"', 1),
        (d1, "T3", "R2", None, "two\nlines", None),
        (d2, "T9", "R9", "S9", "Ouest", 1),
        (d2, "T8", "R8", "S8", "", None),
    ])


def test_large_member_lands_in_pieces(spark, monkeypatch):
    """Pieces put together are the member, and its records are parsed from the same pass."""
    monkeypatch.setattr(ar, "PIECE_BYTES", 50)
    unpacked = ar.unpack_archives(_archives(spark).where(F.col("path").contains("2026-08-04"))).persist()
    pieces = ar.member_pieces(unpacked.where(F.col("member") == "trips.txt")).orderBy("piece").collect()
    assert len(pieces) > 2 and [r.piece for r in pieces] == list(range(len(pieces)))
    assert b"".join(bytes(r.content) for r in pieces) == TRIPS_A.encode("utf-8")
    assert {r.length for r in pieces} == {len(TRIPS_A.encode("utf-8"))}
    assert ar.data_records(unpacked.where(F.col("table_name") == "trips")).count() == 3
    unpacked.unpersist()


def test_inferred_types(spark):
    rows = ["flag,num,yn,code,clock,late,early"]
    for i in range(10_000):
        rows.append(f"{'true' if i % 2 else 'false'},{i % 2},{'Y' if i % 2 else 'N'},12F,08:15:00,{i},{'oops' if i == 5 else i}")
    rows.append("true,1,Y,12F,08:15:00,oops,1")
    archive = _zip({"stops.txt": "\n".join(rows) + "\n"})
    df = spark.createDataFrame([Row(path="raw/2026-08-04/x.zip", content=bytearray(archive))])
    got = {r.column_name: r.inferred_type for r in ar.infer_types(ar.parse_records(df)).collect()}
    assert got == {"flag": "boolean", "num": "bigint", "yn": "string", "code": "string",
                   "clock": "string", "late": "bigint", "early": "string"}
