"""Dimensions, fact and delay metrics against SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.plans import gold
from tests.oracle import assert_same_rows

CASES = [
    ("train_delay", gold.train_delay, gold.TRAIN_DELAY_SQL),
    ("fact_train_trips", gold.fact_of_day, gold.FACT_TRAIN_TRIPS_SQL),
    ("last_stop_per_trip", gold.last_stop_per_trip, gold.LAST_STOP_PER_TRIP_SQL),
    ("max_arrival_per_trip", gold.max_arrival_per_trip, gold.MAX_ARRIVAL_PER_TRIP_SQL),
    ("join_updates_trips", gold.join_updates_trips, gold.JOIN_UPDATES_TRIPS_SQL),
    ("join_fact_routes", gold.join_fact_routes, gold.JOIN_FACT_ROUTES_SQL),
    ("mean_delay_by_route_name", gold.mean_delay_by_route_name, gold.MEAN_DELAY_BY_ROUTE_NAME_SQL),
    ("dim_routes", gold.dim_routes, gold.DIM_ROUTES_SQL),
    ("dim_trips", gold.dim_trips, gold.DIM_TRIPS_SQL),
    ("check_unique", gold.check_unique, gold.CHECK_UNIQUE_SQL),
    ("check_not_null", gold.check_not_null, gold.CHECK_NOT_NULL_SQL),
    ("split_terminals", gold.split_terminals_of_routes, gold.SPLIT_TERMINALS_SQL),
    ("scan_day_partition", gold.scan_day_partition, gold.SCAN_DAY_PARTITION_SQL),
    ("latest_timetable", gold.latest_timetable, gold.LATEST_TIMETABLE_SQL),
    ("latest_snapshot_per_day", gold.latest_snapshot_per_day, gold.LATEST_SNAPSHOT_PER_DAY_SQL),
    ("dedupe_stop_updates", gold.dedupe_stop_updates, gold.DEDUPE_STOP_UPDATES_SQL),
    ("snapshot_summary", gold.snapshot_summary, gold.SNAPSHOT_SUMMARY_SQL),
    ("update_sanity_report", gold.update_sanity_report, gold.UPDATE_SANITY_REPORT_SQL),
    ("daily_route_delay", gold.daily_route_delay, gold.DAILY_ROUTE_DELAY_SQL),
    ("route_delay_trend", gold.route_delay_trend, gold.ROUTE_DELAY_TREND_SQL),
    ("route_on_time_share", gold.route_on_time_share, gold.ROUTE_ON_TIME_SHARE_SQL),
    ("delay_histogram", gold.delay_histogram, gold.DELAY_HISTOGRAM_SQL),
    ("delay_by_local_hour", gold.delay_by_local_hour, gold.DELAY_BY_LOCAL_HOUR_SQL),
    ("delay_by_stop", gold.delay_by_stop, gold.DELAY_BY_STOP_SQL),
    ("trip_delay_gain", gold.trip_delay_gain, gold.TRIP_DELAY_GAIN_SQL),
    ("worst_trips_per_route", gold.worst_trips_per_route, gold.WORST_TRIPS_PER_ROUTE_SQL),
    ("orphan_updates", gold.orphan_updates, gold.ORPHAN_UPDATES_SQL),
    ("unscheduled_stop_updates", gold.unscheduled_stop_updates, gold.UNSCHEDULED_STOP_UPDATES_SQL),
    ("timetable_integrity", gold.timetable_integrity, gold.TIMETABLE_INTEGRITY_SQL),
    ("route_delay_by_direction", gold.route_delay_by_direction, gold.ROUTE_DELAY_BY_DIRECTION_SQL),
    ("delay_change_by_segment", gold.delay_change_by_segment, gold.DELAY_CHANGE_BY_SEGMENT_SQL),
    ("route_delay_by_weekday", gold.route_delay_by_weekday, gold.ROUTE_DELAY_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_root, name, job, sql):
    assert_same_rows(job(spark, medium_root), medium_root, sql)


def test_ranking_order(spark, medium_root):
    assert_same_rows(gold.route_delay_ranking(spark, medium_root), medium_root, gold.ROUTE_DELAY_RANKING_SQL, ordered=True)


def test_all_facts_match_sql(spark, medium_root):
    assert_same_rows(gold.all_facts(spark, medium_root), medium_root, gold.ALL_FACTS_SQL)


def _exact_last_stop_values(root):
    from tests.oracle import duckdb_rows

    _, rows = duckdb_rows(root, gold.FACTS_OF_ALL_DAYS + "\nSELECT route_id, trip_delay FROM last_stops")
    values = {}
    for route, delay in rows:
        values.setdefault(route, []).append(delay)
    return values


def test_percentiles_within_rank_error(spark, medium_root):
    values = _exact_last_stop_values(medium_root)
    got = {r.route_id: r for r in gold.route_delay_percentiles(spark, medium_root).collect()}
    assert set(got) == set(values)
    for route, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[route].rows == n
        for q, v in ((0.5, got[route].p50), (0.9, got[route].p90)):
            assert v in vs
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_error(spark, medium_root):
    from tests.oracle import duckdb_rows

    _, rows = duckdb_rows(
        medium_root,
        gold.FACTS_OF_ALL_DAYS + "\nSELECT date, route_id, count(DISTINCT trip_id) FROM facts GROUP BY ALL",
    )
    exact = {(d, r): n for d, r, n in rows}
    got = {(r.date, r.route_id): r.distinct_trips for r in gold.approx_distinct_trips(spark, medium_root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_day_partition_is_pruned(spark, medium_root, scratch):
    import io
    from contextlib import redirect_stdout

    spark.read.parquet(f"{medium_root}/stop_updates.parquet").write.partitionBy("date").parquet(
        f"{scratch}/stop_updates.parquet")
    df = gold.scan_day_partition(spark, scratch, day="2026-08-08")
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    assert "PartitionFilters: [isnotnull(date" in text.getvalue() and "= 2026-08-08)]" in text.getvalue()
    assert df.count() == spark.read.parquet(f"{medium_root}/stop_updates.parquet").where("date = '2026-08-08'").count()
    latest = gold.scan_day_partition(spark, scratch)
    out = io.StringIO()
    with redirect_stdout(out):
        latest.explain()
    assert "PartitionFilters: [isnotnull(date" in out.getvalue()


def test_fact_plan_prunes_columns_and_pushes_day(spark, medium_root):
    import io
    from contextlib import redirect_stdout

    out = io.StringIO()
    with redirect_stdout(out):
        gold.train_delay(spark, medium_root, day="2026-08-08").explain()
    plan = out.getvalue()
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2026-08-08)" in plan
    assert "departure_delay" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "MapInArrow" not in plan


def test_orphans_include_days_before_the_first_load(spark, medium_root):
    from railyard.operators import quality
    from railyard.sources.tables import TableSet

    t = TableSet(spark, medium_root)
    later_trips = t.trips.where("feed_date > '2026-08-04'")
    got = quality.orphan_updates(t.stop_updates, later_trips).where("date = '2026-08-05'")
    first_day = t.stop_updates.where("date = '2026-08-05'")
    latest = first_day.where(F.col("recuperation_date") == first_day.select(F.max("recuperation_date")).scalar())
    assert got.agg(F.sum("update_rows")).first()[0] == latest.count()


def test_stop_percentiles_within_rank_error(spark, medium_root):
    from tests.oracle import duckdb_rows

    _, rows = duckdb_rows(medium_root, gold.LATEST_SNAPSHOT_PER_DAY_SQL)
    values = {}
    for r in rows:
        if r[4] is not None and r[1] != "":
            values.setdefault(r[1], []).append(r[5])
    got = {r.stop_id: r for r in gold.stop_delay_percentiles(spark, medium_root).collect()}
    assert set(got) == set(values)
    for stop, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[stop].updates == n
        for q, v in ((0.5, got[stop].p50), (0.9, got[stop].p90)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
