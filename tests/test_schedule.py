"""Schedule reports against SQL over the same tables, and the incremental route history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.operators import schedule as ops
from railyard.plans import schedule
from railyard.sources.tables import TableSet
from tests.oracle import assert_same_rows

CASES = [
    ("trips_per_route_day", schedule.trips_per_route_day, schedule.TRIPS_PER_ROUTE_DAY_SQL),
    ("stop_headways", schedule.stop_headways, schedule.STOP_HEADWAYS_SQL),
    ("scheduled_trip_duration", schedule.scheduled_trip_duration, schedule.SCHEDULED_TRIP_DURATION_SQL),
    ("busiest_segments", schedule.busiest_segments, schedule.BUSIEST_SEGMENTS_SQL),
    ("realtime_coverage", schedule.realtime_coverage, schedule.REALTIME_COVERAGE_SQL),
    ("schedule_deviation", schedule.schedule_deviation, schedule.SCHEDULE_DEVIATION_SQL),
    ("timetable_changes", schedule.timetable_changes, schedule.TIMETABLE_CHANGES_SQL),
    ("dim_routes_history", schedule.dim_routes_history, schedule.DIM_ROUTES_HISTORY_SQL),
    ("stop_dwell_overrun", schedule.stop_dwell_overrun, schedule.STOP_DWELL_OVERRUN_SQL),
    ("delay_propagation_by_block", schedule.delay_propagation_by_block, schedule.DELAY_PROPAGATION_BY_BLOCK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_root, name, job, sql):
    assert_same_rows(job(spark, medium_root), medium_root, sql)


def test_history_merge_equals_full_build(spark, medium_root, scratch):
    routes = TableSet(spark, medium_root).routes
    loads = sorted(r.feed_date for r in routes.select("feed_date").distinct().collect())
    history = None
    for i, day in enumerate(loads):
        load = routes.where(F.col("feed_date") == day)
        if history is None:
            history = ops.merge_route_history(
                spark.createDataFrame([], ops.dim_routes_history(routes).schema), load, day)
        else:
            history = ops.merge_route_history(history, load, day)
        path = f"{scratch}/history_{i}"
        history.write.parquet(path)
        history = spark.read.parquet(path)
    full = ops.dim_routes_history(routes)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_stored_history_extends_with_new_loads(spark, medium_root, scratch):
    routes = TableSet(spark, medium_root).routes
    loads = sorted(r.feed_date for r in routes.select("feed_date").distinct().collect())
    path = f"{scratch}/history"
    first = schedule.update_route_history(routes.where(F.col("feed_date") <= loads[2]), path)
    early = sorted(map(tuple, first.where(F.col("valid_to").isNotNull()).collect()), key=repr)
    final = schedule.update_route_history(routes, path)
    assert sorted(map(tuple, final.collect()), key=repr) == sorted(
        map(tuple, ops.dim_routes_history(routes).collect()), key=repr)
    kept = sorted(map(tuple, final.where(F.col("valid_to") <= loads[2]).collect()), key=repr)
    assert kept == early
