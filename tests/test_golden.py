"""A small example checked by hand: ties, NULL arrivals, unknown trips, shared route names,
names without or with extra separators, and a trip seen on two days.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railyard.operators import analytics, quality, warehouse

D1, D2 = dt.date(2026, 8, 4), dt.date(2026, 8, 5)


def _t(day, hh, mm):
    return dt.datetime(day.year, day.month, day.day, hh, mm)


@pytest.fixture()
def tables(spark):
    routes = spark.createDataFrame(
        [("R1", "A", "Alpha - Beta"), ("R2", "B", "Alpha - Beta"), ("R3", "C", "Gamma - Delta - Eps"),
         ("R4", "D", "Loop"), ("R5", "E", None)],
        "route_id string, route_short_name string, route_long_name string",
    ).withColumn("feed_date", F.lit(D1))
    trips = spark.createDataFrame(
        [("K1", "R1", 0), ("K2", "R1", 1), ("K3", "R2", 0), ("K4", "R3", 1), ("K5", "R4", 0)],
        "trip_id string, route_id string, direction_id bigint",
    ).withColumn("feed_date", F.lit(D1))
    rec = _t(D1, 7, 30)
    rows = [
        ("K1", None, 0), ("K1", _t(D1, 8, 30), 60), ("K1", _t(D1, 9, 0), 300),
        ("K2", _t(D1, 9, 0), 120), ("K2", _t(D1, 9, 0), 0),
        ("K3", _t(D1, 8, 30), -60), ("K4", None, 0), ("K9", _t(D1, 8, 30), 999),
    ]
    updates = spark.createDataFrame(
        [(t, "S", None, 0, a, d, rec, D1) for t, a, d in rows],
        "trip_id string, stop_id string, departure_time timestamp_ntz, departure_delay bigint, "
        "arrival_time timestamp_ntz, arrival_delay bigint, recuperation_date timestamp_ntz, date date",
    )
    return routes, trips, updates


def test_fact_and_train_delay(tables):
    routes, trips, updates = tables
    fact = warehouse.fact_train_trips(updates, trips, D1)
    assert fact.count() == 7
    got = {r.route_id: r.mean_delay for r in analytics.train_delay(fact).collect()}
    assert got == {"R1": 140.0, "R2": -60.0}


def test_ranking_merges_shared_names(tables):
    routes, trips, updates = tables
    fact = warehouse.fact_train_trips(updates, trips, D1)
    by_name = analytics.mean_delay_by_route_name(fact, warehouse.dim_routes(routes, D1))
    ranked = [tuple(r) for r in analytics.rank_worst_first(by_name).collect()]
    assert ranked == [("Alpha - Beta", 70.0), ("Gamma - Delta - Eps", 0.0)]


def test_whole_history_keeps_only_latest_arrival(spark, tables):
    routes, trips, updates = tables
    later = spark.createDataFrame(
        [("K1", "S", None, 0, _t(D2, 9, 0), 600, _t(D2, 7, 30), D2)], updates.schema)
    facts = warehouse.facts_for_days(updates.unionByName(later), trips)
    whole = {r.route_id: r.mean_delay for r in analytics.train_delay(facts).collect()}
    assert whole["R1"] == 240.0
    names = analytics.mean_delay_by_route_name(facts, warehouse.dim_routes(routes, D2))
    by_name = {r.route_long_name: r.mean_trip_delay for r in names.collect()}
    assert by_name["Alpha - Beta"] == pytest.approx(1020 / 7)
    daily = {(r.date, r.route_id): r.mean_delay for r in analytics.daily_route_delay(facts).collect()}
    assert daily == {(D1, "R1"): 140.0, (D1, "R2"): -60.0, (D2, "R1"): 600.0}


def test_dimension_and_checks(spark, tables):
    routes, _, _ = tables
    dim = warehouse.dim_routes(routes, D1)
    terminals = {r.route_id: (r.terminal_station_1, r.terminal_station_2) for r in dim.collect()}
    assert terminals == {"R1": ("Alpha", "Beta"), "R2": ("Alpha", "Beta"), "R3": ("Gamma", "Delta"),
                         "R4": ("Loop", ""), "R5": (None, None)}
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(dim).collect()}
    assert nulls == {"route_id": 0, "terminal_station_1": 1, "terminal_station_2": 1}
    assert quality.check_unique(dim).count() == 0
    repeated = quality.check_unique(dim.unionByName(dim.where("route_id = 'R1'"))).collect()
    assert [(r.route_id, r.occurrences) for r in repeated] == [("R1", 2)]


def test_results_ignore_partitioning_and_time_zone(spark, medium_root):
    from railyard.sources.tables import TableSet

    t = TableSet(spark, medium_root)

    def run(updates, trips):
        return sorted(map(tuple, analytics.daily_route_delay(warehouse.facts_for_days(updates, trips)).collect()), key=repr)

    base = run(t.stop_updates, t.trips)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = run(t.stop_updates.repartition(13), t.trips.repartition(5))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [(a, b, round(c, 9)) for a, b, c in base] == [(a, b, round(c, 9)) for a, b, c in other]
