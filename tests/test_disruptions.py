"""Disruption reports against SQL over the same tables, and spells that cross time slices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railyard.operators import disruptions as operators


def test_busy_stop_with_many_walks(spark):
    """Each connection counts once, whichever of its two stops has more trains.

    For a walk only the trains of the quieter stop are repeated: here 200 walks lead to and
    from a stop with 300 trains, and each other stop has one train.
    """
    start = dt.datetime(2026, 8, 4, 8)
    rows = [(f"h{i}", "HUB", at := start + dt.timedelta(seconds=7 * i), i % 5 * 60, at, i % 3 * 60) for i in range(300)]
    rows += [(f"s{i}", f"S{i}", at := start + dt.timedelta(seconds=11 * i), i % 4 * 60, at, 0) for i in range(200)]
    updates = spark.createDataFrame(rows, "trip_id string, stop_id string, arrival_time timestamp_ntz, arrival_delay long, departure_time timestamp_ntz, departure_delay long")
    walks = [(a, b, 2, 60 + i % 3) for i in range(200) for a, b in (("HUB", f"S{i}"), (f"S{i}", "HUB"))]
    transfers = spark.createDataFrame(walks, "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time long")
    expected = {}
    steps = {(a, b): w for a, b, _, w in walks} | {(r[1], r[1]): 0 for r in rows}
    at_stop = {}
    for r in rows:
        at_stop.setdefault(r[1], []).append((r[0], (r[2] - start).total_seconds(), r[3], r[5]))
    for (a, b), walk in steps.items():
        for trip, time, late, _ in at_stop[a]:
            for other, leaves, _, held in at_stop[b]:
                if trip != other and 0 <= (leaves - held) - (time - late) - walk <= 600:
                    found = expected.setdefault((a, b), [0, 0])
                    found[0] += 1
                    found[1] += leaves - time < walk
    got = {(r.from_stop_id, r.to_stop_id): [r.connections, r.missed] for r in operators.missed_connections(updates, transfers).collect()}
    assert got == expected and len(got) > 300
    arrivals, departures = operators._events(updates, "arrival"), operators._events(updates, "departure")
    sides = operators.walks_with_trains(arrivals, departures, transfers)
    repeated = sides.select(F.sum(F.least("arrivals", "departures"))).first()[0]
    assert repeated == 2 * 200 + 200 + 300


def test_spells_cross_slices_and_days(spark):
    """Late arrivals every half hour for two days are one spell; one second more ends it."""
    start = dt.datetime(2026, 8, 4, 1)
    times = [start + dt.timedelta(minutes=30 * i) for i in range(96)]
    times.append(times[-1] + dt.timedelta(seconds=1801))
    rows = [("A", f"t{i % 5}", at, 900 + i) for i, at in enumerate(times)] * 2 + [("A", "t", start, 899), ("", "t", start, 5000), ("A", "t", None, 5000)]
    updates = spark.createDataFrame(rows, "stop_id string, trip_id string, arrival_time timestamp_ntz, arrival_delay long")
    got = sorted(tuple(r) for r in operators.delay_episodes(updates).collect())
    assert got == [("A", start, times[95], 5, 995), ("A", times[96], times[96], 1, 996)]
