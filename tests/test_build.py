"""Gold builds: checks before writes, table and partition replacement, backfill, daily run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railyard.operators import analytics, warehouse
from railyard.plans import build, gold
from railyard.sources.tables import TableSet
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_build_gold_matches_train_delay(spark, medium_root, scratch):
    got = build.build_gold(spark, medium_root, out_root=scratch)
    assert_same_rows(got, medium_root, gold.TRAIN_DELAY_SQL)
    checks = {r.check_name: r.failing_rows for r in spark.read.parquet(f"{scratch}/gold/checks").collect()}
    assert set(checks) == {"unique:route_id", "not_null:route_id", "not_null:terminal_station_1",
                           "not_null:terminal_station_2"}
    assert checks["not_null:route_id"] == 0


def test_fail_mode_writes_nothing(spark, medium_root, scratch):
    t = TableSet(spark, medium_root)
    dup = t.routes.unionByName(t.routes)
    with pytest.raises(build.CheckFailed, match="unique:route_id"):
        build.run_build_gold(dup, t.trips, t.stop_updates, None, f"{scratch}/gold", mode="fail")
    import os

    assert not os.path.exists(f"{scratch}/gold")


def test_write_gold_table_keeps_second(spark, medium_root, scratch):
    t = TableSet(spark, medium_root)
    got = build.write_gold_table(spark, medium_root, out_root=scratch)
    latest = t.stop_updates.select(F.max("date")).first()[0]
    expected = analytics.train_delay(warehouse.fact_train_trips(t.stop_updates, t.trips, latest))
    assert _rows(got) == _rows(expected)


def test_write_fact_partitioned_replaces_day(spark, medium_root, scratch):
    t = TableSet(spark, medium_root)
    got = build.write_fact_partitioned(spark, medium_root, out_root=scratch)
    first = t.stop_updates.select(F.min("date")).first()[0]
    last = t.stop_updates.select(F.max("date")).first()[0]
    expected = warehouse.fact_train_trips(t.stop_updates, t.trips, first).unionByName(
        warehouse.fact_train_trips(t.stop_updates, t.trips, last))
    assert _rows(got) == _rows(expected)


def test_backfill_equals_daily_runs(spark, medium_root, scratch):
    t = TableSet(spark, medium_root)
    got = build.backfill_days(spark, medium_root, "2026-08-05", "2026-08-10", out_root=scratch)
    daily = None
    for i in range(6):
        day = dt.date(2026, 8, 5) + dt.timedelta(days=i)
        f = warehouse.fact_train_trips(t.stop_updates, t.trips, day)
        daily = f if daily is None else daily.unionByName(f)
    assert _rows(got) == _rows(daily)
    # Backfilling a later range leaves these days in place.
    build.run_backfill(t.stop_updates, t.trips, "2026-08-11", "2026-08-12", f"{scratch}/gold")
    assert build.read_fact(spark, f"{scratch}/gold").where("date <= '2026-08-10'").count() == len(_rows(daily))


def test_daily_feed_run(spark, medium_root, scratch):
    first = _rows(build.daily_feed_run(spark, medium_root, day="2026-08-16", out_root=scratch))
    again = _rows(build.daily_feed_run(spark, medium_root, day="2026-08-16", out_root=scratch))
    assert first == again
    assert len(first) > 0
    # Bronze copies and silver tables exist for the day.
    assert spark.read.parquet(f"{scratch}/bronze/continue").where("date = '2026-08-16'").count() > 0
    assert spark.read.parquet(f"{scratch}/silver/theory/trips").where("date = '2026-08-16'").count() > 0


def test_query_gold_by_name(spark, small_root, scratch):
    df = build.query_gold_by_name(spark, small_root, out_root=scratch)
    assert df.count() == gold.train_delay(spark, small_root).count()


def test_published_tables_read_back(spark, medium_root, scratch):
    assert_same_rows(gold.publish_train_delay(spark, medium_root, out_root=scratch), medium_root, gold.TRAIN_DELAY_SQL)
    assert_same_rows(gold.publish_fact(spark, medium_root, out_root=scratch), medium_root, gold.FACT_TRAIN_TRIPS_SQL)
    assert_same_rows(gold.publish_dim_routes(spark, medium_root, out_root=scratch), medium_root, gold.DIM_ROUTES_SQL)
    assert_same_rows(gold.publish_dim_trips(spark, medium_root, out_root=scratch), medium_root, gold.DIM_TRIPS_SQL)
    import os

    assert sorted(os.listdir(f"{scratch}/gold")) == ["dim_routes", "dim_trips", "fact_train_trips", "train_delay"]


def test_late_timetable_rewrites_only_its_days(spark, small_root, scratch):
    """The load of 9 August applies on the 9th and 10th; a second delivery changes nothing."""
    t = TableSet(spark, small_root)
    load, root = dt.date(2026, 8, 9), f"{scratch}/gold"
    earlier = t.trips.where(F.col("feed_date") != F.lit(load))
    build.replace_partitions(warehouse.facts_for_days(t.stop_updates, earlier), f"{root}/fact_train_trips")

    def files() -> dict[str, set[str]]:
        return {day: set(os.listdir(f"{root}/fact_train_trips/{day}")) for day in os.listdir(f"{root}/fact_train_trips") if "=" in day}

    before = files()
    for _ in range(2):
        assert build.run_late_timetable(t.stop_updates, t.trips, load, root) == [load, dt.date(2026, 8, 10)]
        assert_same_rows(build.read_fact(spark, root), small_root, gold.ALL_FACTS_SQL)
    after = files()
    # A day without facts, before and after, has no files to rewrite.
    holding = {f"date={r.date}" for r in build.read_fact(spark, root).select("date").distinct().collect()}
    rewritten = {"date=2026-08-09", "date=2026-08-10"} & holding
    assert rewritten and {day for day in after if after[day] != before.get(day)} == rewritten
