"""Reports on a service day against SQL over the same tables, and small cases written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railyard.operators import journeys as operators
from railyard.plans import journeys
from tests.oracle import assert_same_rows

CASES = [
    ("direct_connections", journeys.direct_connections, journeys.DIRECT_CONNECTIONS_SQL),
    ("train_kilometres", journeys.train_kilometres, journeys.TRAIN_KILOMETRES_SQL),
    ("departure_board", journeys.departure_board, journeys.DEPARTURE_BOARD_SQL),
]

LOAD = dt.date(2026, 8, 4)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_root, name, job, sql):
    assert assert_same_rows(job(spark, medium_root), medium_root, sql) > 0


def _tables(spark, calls, days=(20260804,)):
    """Calls as (trip, sequence, stop, clock) of trips that all run on ``days`` under one service."""
    stop_times = spark.createDataFrame(
        [(t, n, s, c, c, LOAD) for t, n, s, c in calls],
        "trip_id string, stop_sequence long, stop_id string, arrival_time string, departure_time string, feed_date date",
    )
    trips = stop_times.select("trip_id", "feed_date").distinct().select(
        "*", F.lit("s").alias("service_id"), F.lit("r").alias("route_id"), F.lit("to").alias("trip_headsign")
    )
    calendar = spark.createDataFrame(
        [("s", day, 1, LOAD) for day in days], "service_id string, service_date long, exception_type long, feed_date date"
    )
    return stop_times, trips, calendar


def test_a_loop_links_stations_once_per_train(spark):
    """A to B and back to A's other platform: no link from A to itself, repeated rows count once."""
    calls = [("t", 1, "A1", "08:00:00"), ("t", 2, "B", "08:10:00"), ("t", 3, "A2", "08:30:00"), ("t", 4, "B", "24:10:00"), ("t", 5, None, "25:00:00")]
    stop_times, trips, calendar = _tables(spark, calls * 2)
    stops = spark.createDataFrame([("A1", "A", LOAD), ("A2", None, LOAD), ("A2", "A", LOAD)], "stop_id string, parent_station string, feed_date date")
    got = operators.direct_connections(stop_times, trips, calendar, stops, LOAD).collect()
    assert {tuple(r) for r in got} == {("A", "B", 1, 600, 28800, 30600), ("B", "A", 1, 1200, 29400, 29400)}


def test_lengths_skip_calls_without_a_place(spark):
    """A quarter of the equator, with an unknown stop between; a trip without places has length 0."""
    calls = [("t", 1, "A", None), ("t", 2, "X", None), ("t", 3, "B", None), ("t", None, "A", None), ("u", 1, "X", None)]
    stop_times, trips, calendar = _tables(spark, calls)
    stops = spark.createDataFrame(
        [("A", 0.0, 0.0, LOAD), ("A", 5.0, 0.0, LOAD), ("B", 0.0, 90.0, LOAD), ("X", 1.0, None, LOAD)],
        "stop_id string, stop_lat double, stop_lon double, feed_date date",
    )
    routes = spark.createDataFrame([("r", None, LOAD), ("r", "op", LOAD)], "route_id string, agency_id string, feed_date date")
    got = operators.train_kilometres(stop_times, trips, routes, calendar, stops).collect()
    assert [tuple(r)[:3] for r in got] == [(LOAD, "op", 2)]
    assert got[0].train_km == pytest.approx(6371 * 3.141592653589793 / 2)


def test_board_around_midnight(spark):
    """Yesterday's late train, delayed past midnight, is on today's board; its last stop is not."""
    calls = [("t", 1, "A", "23:50:00"), ("t", 2, "B", "24:20:00"), ("t", 3, "C", "24:40:00"), ("t", 9, None, None)]
    stop_times, trips, calendar = _tables(spark, calls, days=(20260804, 20260805))
    midnight = dt.datetime(2026, 8, 4, 22)  # in UTC
    before = midnight - dt.timedelta(minutes=1)
    reports = [
        ("t", "A", midnight + dt.timedelta(minutes=5), 900, before), ("t", "A", midnight + dt.timedelta(minutes=4), 840, before),
        ("t", "A", midnight - dt.timedelta(minutes=10), 0, before - dt.timedelta(hours=1)), ("t", "B", None, 60, before),
        ("t", "B", midnight + dt.timedelta(hours=2), 0, midnight + dt.timedelta(hours=1)),
    ]
    updates = spark.createDataFrame(reports, "trip_id string, stop_id string, departure_time timestamp_ntz, departure_delay long, recuperation_date timestamp_ntz")
    got = operators.departure_board(stop_times, trips, calendar, updates, F.lit(str(midnight)).cast("timestamp_ntz"), 60).collect()
    assert {(r.stop_id, r.expected_departure, r.delay) for r in got} == {
        ("A", midnight + dt.timedelta(minutes=5), 900), ("B", midnight + dt.timedelta(minutes=20), None),
    }
