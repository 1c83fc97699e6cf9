"""Null, repeated and malformed rows with results written out by hand."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from railyard.functions.columns import clock_seconds, yyyymmdd_to_date
from railyard.operators import analytics, archives, network, schedule

CALLS = "trip_id string, stop_id string, stop_sequence long, arrival_time string, departure_time string"


def test_stops_without_id_are_never_reached(spark):
    rows = [("t", "A", 1, "08:00:00", "08:00:00"), ("t", None, 2, "08:10:00", "08:10:00"), ("t", "B", 3, "08:20:00", "08:20:00")]
    walks = spark.createDataFrame([("B", None, 60)], "from_stop_id string, to_stop_id string, min_transfer_time long")
    walks = network.transfer_walks(walks.withColumn("transfer_type", F.lit(2)))
    got = network.earliest_arrivals(network.trip_calls(spark.createDataFrame(rows, CALLS)), walks, "A", 8 * 3600)
    assert {tuple(r) for r in got.collect()} == {("A", 28800), ("B", 30000)}


def test_calls_without_a_time_are_ignored(spark):
    """Nobody boards or leaves where one of the two times is missing."""
    rows = [("t", "A", 1, "08:00:00", "08:00:00"), ("t", "B", 2, "08:10:00", None), ("t", "C", 3, "08:20:00", "08:20:00")]
    walks = network.transfer_walks(spark.createDataFrame([], "from_stop_id string, to_stop_id string, min_transfer_time long, transfer_type long"))
    calls = network.trip_calls(spark.createDataFrame(rows, CALLS))
    assert {tuple(r) for r in network.earliest_arrivals(calls, walks, "A", 28800).collect()} == {("A", 28800), ("C", 30000)}
    assert network.earliest_arrivals(calls, walks, None, 28800).count() == 0


def test_headways_of_calls_without_a_stop(spark):
    day = dt.date(2026, 8, 4)
    times = [("t1", None, "08:00:00"), ("t2", None, "08:30:00"), ("t2", None, "08:30:00"), ("t1", "A", "09:00:00"), ("t2", "A", "bad")]
    calls = spark.createDataFrame([(*t, day) for t in times], "trip_id string, stop_id string, departure_time string, feed_date date")
    trips = spark.createDataFrame([("t1", "s", day), ("t2", "s", day)], "trip_id string, service_id string, feed_date date")
    trips = trips.withColumn("route_id", F.lit("r"))
    days = spark.createDataFrame([("s", 20260804, 1, day)], "service_id string, service_date long, exception_type long, feed_date date")
    got = schedule.stop_headways(calls, trips, days, day).collect()
    assert {tuple(r) for r in got} == {(None, 3, 2, 1800), ("A", 2, 1, None)}


def test_repeated_snapshot_gives_the_same_segments(spark):
    at = dt.datetime(2026, 8, 4, 8)
    rows = [("t", "A", at, 0), ("t", "B", at + dt.timedelta(minutes=9), 60)]
    once = spark.createDataFrame(rows, "trip_id string, stop_id string, arrival_time timestamp_ntz, arrival_delay long")
    for updates in (once, once.unionByName(once)):
        assert [tuple(r) for r in analytics.delay_change_by_segment(updates).collect()] == [("A", "B", 1, 60.0)]


def test_values_with_extra_characters_are_malformed(spark):
    rows = spark.createDataFrame([("202608041", "08:00:00\n", "12\n"), ("20260804", "08:00:00", "12")], "day string, clock string, cell string")
    got = rows.select(yyyymmdd_to_date("day"), clock_seconds("clock"), archives.typed_cell(F.col("cell"), "bigint")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (dt.date(2026, 8, 4), 28800, 12)]


def test_a_damaged_member_leaves_the_others(spark):
    """The archive is corrupted on purpose in the bytes of one member."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("shapes.txt", "shape_id\ndamage me\n")
        archive.writestr("routes.txt", "route_id\nR1\n")
    content = buffer.getvalue().replace(b"damage me", b"damaged!!")
    unzipped = archives.unzip_archives(spark.createDataFrame([("a.zip", bytearray(content))], "path string, content binary"))
    assert [r.member for r in archives.members(unzipped).collect()] == ["routes.txt"]
    assert [tuple(r) for r in archives.unreadable_archives(unzipped).collect()] == [("a.zip", "shapes.txt")]


def test_late_trips_by_hour(spark):
    day, load = dt.date(2026, 8, 5), dt.date(2026, 8, 4)
    ends = [("a", "R", 301), ("a", "R", 301), ("b", "R", 300), ("c", None, 900), ("d", "R", None)]
    stops = spark.createDataFrame([(day, *e) for e in ends], "date date, trip_id string, route_id string, trip_delay long")
    times = [("a", "25:10:00", load), ("a", "25:40:00", load), ("b", "01:59:59", load), ("c", None, load)]
    calls = spark.createDataFrame(times, "trip_id string, departure_time string, feed_date date")
    got = schedule.late_trip_share_by_hour(stops, calls).collect()
    assert {tuple(r) for r in got} == {("R", 1, 2, 1, 0.5), (None, None, 1, 1, 1.0), ("R", None, 1, 0, 0.0)}
