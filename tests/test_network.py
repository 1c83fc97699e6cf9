"""Interchange groups and earliest arrivals against brute-force searches in plain Python."""

from __future__ import annotations


from pyspark.sql import functions as F

from railyard.functions.columns import yyyymmdd_to_date
from railyard.operators import network
from railyard.plans import network as jobs
from railyard.sources.tables import TableSet


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_transfer_groups_match_union_find(spark, medium_root):
    t = TableSet(spark, medium_root)
    load = t.stops.select(F.max("feed_date")).first()[0]
    stops = t.stops.where(F.col("feed_date") == load).collect()
    transfers = t.transfers.where(F.col("feed_date") == load).collect()
    nodes = {s.stop_id for s in stops} | {s.parent_station for s in stops if s.parent_station}
    nodes |= {x.from_stop_id for x in transfers} | {x.to_stop_id for x in transfers}
    edges = [(s.stop_id, s.parent_station) for s in stops if s.parent_station]
    edges += [(x.from_stop_id, x.to_stop_id) for x in transfers if x.transfer_type != 3]
    expected = _components(nodes, edges)
    got = {r.stop_id: (r.group_id, r.group_size) for r in jobs.station_transfer_groups(spark, medium_root).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    n = 300
    stops = spark.createDataFrame(
        [(f"S{i:04d}", f"S{i + 1:04d}" if i + 1 < n else None) for i in range(n)], "stop_id string, parent_station string"
    )
    transfers = spark.createDataFrame([], "from_stop_id string, to_stop_id string, transfer_type bigint")
    got = network.station_transfer_groups(stops, transfers).collect()
    assert {(r.group_id, r.group_size) for r in got} == {("S0000", n)}


def _seconds(clock):
    if clock is None:
        return None
    h, m, s = clock.split(":")
    return int(h) * 3600 + int(m) * 60 + int(s)


def _brute_force(calls, walks, origin, t0):
    best = {origin: t0}
    changed = True
    while changed:
        changed = False
        for trip, rows in calls.items():
            boards = [seq for stop, seq, arr, dep in rows if stop in best and dep is not None and dep >= best[stop]]
            if not boards:
                continue
            first = min(boards)
            for stop, seq, arr, dep in rows:
                if seq > first and arr is not None and arr < best.get(stop, 1 << 60):
                    best[stop] = arr
                    changed = True
        for a, b, w in walks:
            if a in best and best[a] + w < best.get(b, 1 << 60):
                best[b] = best[a] + w
                changed = True
    return best


def test_earliest_arrivals_match_brute_force(spark, medium_root):
    t = TableSet(spark, medium_root)
    load = t.stop_times.select(F.max("feed_date")).first()[0]
    day = load
    cal = t.calendar_dates.where(F.col("feed_date") == load).select(
        "service_id", yyyymmdd_to_date("service_date").alias("d"), "exception_type").collect()
    added = {c.service_id for c in cal if c.d == day and c.exception_type == 1}
    removed = {c.service_id for c in cal if c.d == day and c.exception_type == 2}
    running = {r.trip_id for r in t.trips.where(F.col("feed_date") == load).collect() if r.service_id in added - removed}
    calls = {}
    for r in t.stop_times.where(F.col("feed_date") == load).collect():
        if r.trip_id in running and r.stop_sequence is not None:
            calls.setdefault(r.trip_id, []).append((r.stop_id, r.stop_sequence, _seconds(r.arrival_time), _seconds(r.departure_time)))
    walks = [(x.from_stop_id, x.to_stop_id, x.min_transfer_time or 0)
             for x in t.transfers.where(F.col("feed_date") == load).collect() if x.transfer_type != 3]
    origin = "SP:HUB:0001"
    for t0 in (6 * 3600, 17 * 3600):
        expected = _brute_force(calls, walks, origin, t0)
        got = {r.stop_id: r.earliest_arrival for r in jobs.earliest_arrival_times(
            spark, medium_root, service_day=day, origin=origin, start_second=t0).collect()}
        assert got == expected
        assert got[origin] == t0
