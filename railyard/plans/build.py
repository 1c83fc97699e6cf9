"""Gold builds: checks, dimensions, the dated fact and ``train_delay``, and multi-day runs.

Plain Parquet has no transaction across tables, so the route checks run before any gold
write: in fail mode a failing check stops the run with nothing written; in report mode the
findings are stored in a check report and the run goes on.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import schemas
from railyard.functions.columns import as_date, path_date
from railyard.operators import analytics, archives as ar, quality, realtime as rt, warehouse
from railyard.plans.defaults import known_day
from railyard.plans.realtime import run_trip_update_ingest, silver_updates
from railyard.plans.timetable import run_timetable_ingest, silver_table
from railyard.session import fresh_root
from railyard.sinks.writes import read_partitioned, replace_partitions, replace_table
from railyard.sources.catalog import register_gold_views
from railyard.sources.tables import TableSet, load_for_days, restrict_days


class CheckFailed(RuntimeError):
    """A route-dimension check failed in fail mode; nothing was written to gold."""


def read_fact(spark: SparkSession, gold_root: str) -> DataFrame:
    """The stored gold fact under ``gold_root``, all days, with its fixed schema."""
    return read_partitioned(spark, f"{gold_root}/fact_train_trips", schemas.FACT_TRAIN_TRIPS)


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A stored gold table (dimension or ``train_delay``) under ``gold_root``."""
    from railyard.sources.catalog import GOLD_TABLES

    return spark.read.schema(GOLD_TABLES[name]).parquet(f"{gold_root}/{name}")


def run_build_gold(routes: DataFrame, trips: DataFrame, updates: DataFrame, day, gold_root: str,
                   mode: str = "report") -> dict:
    """Build the dimensions, fact partition ``day`` and ``train_delay`` under ``gold_root``.

    Returns the check findings. ``mode`` is ``"fail"`` or ``"report"``.
    """
    spark = updates.sparkSession
    day = known_day(day, updates)
    dim_r = warehouse.dim_routes(routes, day)
    dim_t = warehouse.dim_trips(trips, day)
    report = quality.check_report(dim_r).withColumn("date", as_date(day))
    findings = {r.check_name: r.failing_rows for r in report.collect()}
    failing = sorted(name for name, n in findings.items() if n)
    if mode == "fail" and failing:
        raise CheckFailed("route checks failed: " + ", ".join(f"{n} ({findings[n]} rows)" for n in failing))
    fact = warehouse.fact_train_trips(updates, trips, day)
    writes = [
        lambda: replace_partitions(report, f"{gold_root}/checks", days=[day]),
        lambda: replace_table(dim_r, f"{gold_root}/dim_routes"),
        lambda: replace_table(dim_t, f"{gold_root}/dim_trips"),
        lambda: replace_partitions(fact, f"{gold_root}/fact_train_trips", days=[day]),
    ]
    # Independent writes run as concurrent jobs; train_delay then reads the stored fact.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    stored = read_fact(spark, gold_root).where(F.col("date") == as_date(day))
    replace_table(analytics.train_delay(stored), f"{gold_root}/train_delay")
    return findings


def build_gold(spark: SparkSession, root: str, day=None, out_root: str | None = None,
               mode: str = "report") -> DataFrame:
    """Build gold for one day from the silver tables of ``root``; returns ``train_delay``."""
    t = TableSet(spark, root)
    gold_root = f"{out_root or fresh_root(spark, 'build_gold')}/gold"
    run_build_gold(t.routes, t.trips, t.stop_updates, day, gold_root, mode)
    return read_gold(spark, gold_root, "train_delay")


def write_gold_table(spark: SparkSession, root: str, first_day=None, second_day=None,
                     out_root: str | None = None) -> DataFrame:
    """Write ``train_delay`` of one day, then of another, to one location; read it back.

    Defaults: the earliest and the latest day of the updates.
    """
    t = TableSet(spark, root)
    updates = t.stop_updates
    first_day = known_day(first_day, updates, pick=F.min)
    second_day = known_day(second_day, updates)
    path = f"{out_root or fresh_root(spark, 'write_gold_table')}/gold/train_delay"
    for day in (first_day, second_day):
        replace_table(analytics.train_delay(warehouse.fact_train_trips(updates, t.trips, day)), path)
    return spark.read.schema(schemas.TRAIN_DELAY).parquet(path)


def write_fact_partitioned(spark: SparkSession, root: str, first_day=None, second_day=None,
                           out_root: str | None = None) -> DataFrame:
    """Write the fact of one day, then another, then the first again; read the table back."""
    t = TableSet(spark, root)
    updates = t.stop_updates
    first_day = known_day(first_day, updates, pick=F.min)
    second_day = known_day(second_day, updates)
    gold_root = f"{out_root or fresh_root(spark, 'write_fact_partitioned')}/gold"
    for day in (first_day, second_day, first_day):
        replace_partitions(warehouse.fact_train_trips(updates, t.trips, day), f"{gold_root}/fact_train_trips",
                           days=[day])
    return read_fact(spark, gold_root)


def _day_range(updates: DataFrame, first, last) -> tuple[dt.date, dt.date]:
    return known_day(first, updates, pick=F.min), known_day(last, updates)


def run_backfill(updates: DataFrame, trips: DataFrame, first, last, gold_root: str) -> None:
    """Rebuild fact partitions ``first``..``last`` in one job, then recompute ``train_delay``.

    Each day joins only its own timetable load; every day of the range is replaced, so a
    day that lost its updates is left empty. Days outside the range are untouched.
    """
    spark = updates.sparkSession
    a, b = _day_range(updates, first, last)
    days = [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
    replace_partitions(warehouse.facts_for_days(updates, trips, a, b), f"{gold_root}/fact_train_trips", days=days)
    stored = restrict_days(read_fact(spark, gold_root), a, b)
    replace_partitions(analytics.daily_route_delay(stored), f"{gold_root}/train_delay_daily", days=days)
    replace_table(analytics.train_delay(stored.where(F.col("date") == as_date(b))), f"{gold_root}/train_delay")


def backfill_days(spark: SparkSession, root: str, first=None, last=None, out_root: str | None = None) -> DataFrame:
    """Rebuild the fact for days ``first``..``last`` from stored silver data; returns those days."""
    t = TableSet(spark, root)
    gold_root = f"{out_root or fresh_root(spark, 'backfill_days')}/gold"
    run_backfill(t.stop_updates, t.trips, first, last, gold_root)
    a, b = _day_range(t.stop_updates, first, last)
    return restrict_days(read_fact(spark, gold_root), a, b)


def changed_days(days: DataFrame, before: DataFrame, after: DataFrame, load_day) -> list[dt.date]:
    """The ``date`` values of ``days`` whose timetable in effect is the late load ``load_day``.

    ``before`` and ``after`` are the timetable rows without and with it. A day counts if its
    load differs between the two, or if it is the late load already, so that a repeated
    delivery is applied again. There is one row per calendar day.
    """
    dates = days.select("date").distinct()
    old = load_for_days(dates, before.select("feed_date"), keep_unloaded=True).withColumnRenamed("feed_date", "old")
    new = load_for_days(dates, after.select("feed_date"), keep_unloaded=True)
    moved = ~F.col("feed_date").eqNullSafe(F.col("old")) | (F.col("feed_date") == as_date(load_day))
    return sorted(r.date for r in new.join(old, "date").where(moved).select("date").collect())


def run_late_timetable(updates: DataFrame, trips: DataFrame, load_day, gold_root: str) -> list[dt.date]:
    """Rebuild the stored fact of the days that use timetable load ``load_day``; returns them.

    The partitions of all other days are left as they are.
    """
    days = changed_days(updates, trips.where(F.col("feed_date") != as_date(load_day)), trips, load_day)
    if days:
        affected = updates.where(F.col("date").isin(days))
        replace_partitions(warehouse.facts_for_days(affected, trips), f"{gold_root}/fact_train_trips", days=days)
    return days


def apply_late_timetable(spark: SparkSession, root: str, load_day=None, out_root: str | None = None) -> DataFrame:
    """Store the fact of all days without one timetable load, then let that load arrive.

    ``load_day`` defaults to the latest load that begins before the last day of the updates.
    Returns the stored fact of all days.
    """
    t = TableSet(spark, root)
    updates, trips = t.stop_updates, t.trips
    load_day = known_day(load_day, trips.where(F.col("feed_date") <= updates.select(F.max("date")).scalar()), "feed_date")
    gold_root = f"{out_root or fresh_root(spark, 'apply_late_timetable')}/gold"
    earlier = trips.where(F.col("feed_date") != as_date(load_day))
    replace_partitions(warehouse.facts_for_days(updates, earlier), f"{gold_root}/fact_train_trips")
    run_late_timetable(updates, trips, load_day, gold_root)
    return read_fact(spark, gold_root)


def _timetable_store(given: DataFrame, loaded: DataFrame) -> DataFrame:
    """Stored timetable rows plus rows loaded from archives, both keyed by load day."""
    columns = [c for c in given.columns if c != "feed_date"]
    extra = loaded.withColumnRenamed("date", "feed_date")
    for c in columns:
        if c not in extra.columns:
            extra = extra.withColumn(c, F.lit(None).cast(given.schema[c].dataType))
    return given.unionByName(extra.select(*columns, "feed_date"))


def daily_feed_run(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """One day end to end: land and convert both feeds, then build gold in report mode.

    ``day`` defaults to the latest snapshot folder day. Returns ``train_delay`` of the day.
    """
    t = TableSet(spark, root)
    snapshots = t.rt_snapshots
    snap_day = path_date("path", rt.SNAPSHOT_DAY_PATTERN)
    day = known_day(day, snapshots, snap_day)
    out_root = out_root or fresh_root(spark, "daily_feed_run")
    archives = t.timetable_archives.where(path_date("path", ar.ARCHIVE_DAY_PATTERN) == as_date(day))
    # The two feeds are independent until the gold build, so they load concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        timetable = pool.submit(run_timetable_ingest, archives, out_root)
        realtime = pool.submit(run_trip_update_ingest, snapshots.where(snap_day == as_date(day)), out_root, [day])
        timetable.result()
        realtime.result()
    trips = _timetable_store(t.trips, silver_table(spark, out_root, "trips", pinned_only=True))
    routes = _timetable_store(t.routes, silver_table(spark, out_root, "routes", pinned_only=True))
    updates = silver_updates(spark, out_root)
    gold_root = f"{out_root}/gold"
    run_build_gold(routes, trips, updates, day, gold_root, mode="report")
    return read_gold(spark, gold_root, "train_delay")


def query_gold_by_name(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Build gold for a day, register its tables as views and query them by name in SQL.

    The example question: each route's name, terminals, mean last-stop delay and number of
    fact rows.
    """
    gold_root = f"{out_root or fresh_root(spark, 'query_gold_by_name')}/gold"
    t = TableSet(spark, root)
    run_build_gold(t.routes, t.trips, t.stop_updates, day, gold_root, mode="report")
    register_gold_views(spark, gold_root)
    return spark.sql(GOLD_ROUTE_SUMMARY_QUERY)


# An ad hoc question over the gold views, answered by Spark SQL.
GOLD_ROUTE_SUMMARY_QUERY = """
SELECT d.route_id, r.route_long_name, r.terminal_station_1, r.terminal_station_2, d.mean_delay,
       coalesce(f.fact_rows, 0) AS fact_rows
FROM train_delay d
LEFT JOIN (SELECT route_id, count(*) AS fact_rows FROM fact_train_trips GROUP BY route_id) f
  ON d.route_id IS NOT DISTINCT FROM f.route_id
LEFT JOIN (SELECT DISTINCT route_id, route_long_name, terminal_station_1, terminal_station_2
                              FROM dim_routes) r ON d.route_id = r.route_id
"""
