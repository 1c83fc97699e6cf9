"""Table-level schedule reports over a data root, with SQL statements of their results.

Day parameters default to the latest load (for timetable-only reports) or the latest
realtime day (for reports that compare with the realtime feed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import schedule
from railyard.operators.analytics import last_stop_per_trip
from railyard.plans import gold
from railyard.plans.defaults import known_day, resolve_day
from railyard.session import fresh_root
from railyard.sources.tables import TableSet, in_effect, latest_snapshot_of_day


def trips_per_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled trips per route on every service day of the timetable span."""
    t = TableSet(spark, root)
    return schedule.trips_per_route_day(t.trips, t.calendar_dates)


RUNNING_SERVICES = """
running AS (
  SELECT feed_date, service_id, strptime(CAST(service_date AS VARCHAR), '%Y%m%d')::DATE AS service_date
  FROM calendar_dates GROUP BY ALL
  HAVING bool_or(exception_type = 1) AND NOT coalesce(bool_or(exception_type = 2), false)
)"""

TRIPS_PER_ROUTE_DAY_SQL = """
WITH""" + RUNNING_SERVICES + """,
days AS (
  SELECT CAST(d AS DATE) AS service_date FROM generate_series(
    (SELECT min(feed_date) FROM trips)::TIMESTAMP,
    (SELECT max(strptime(CAST(service_date AS VARCHAR), '%Y%m%d')) FROM calendar_dates),
    INTERVAL 1 DAY) g(d)
),
day_loads AS (
  SELECT service_date, (SELECT max(feed_date) FROM trips WHERE feed_date <= service_date) AS feed_date FROM days
)
SELECT dl.service_date, t.route_id, count(DISTINCT t.trip_id) AS trips
FROM day_loads dl
JOIN running r ON r.feed_date = dl.feed_date AND r.service_date = dl.service_date
JOIN trips t ON t.feed_date = dl.feed_date AND t.service_id = r.service_id
GROUP BY ALL"""


def stop_headways(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Departures and the longest gap between them at each stop on one service day."""
    t = TableSet(spark, root)
    stop_times = t.stop_times
    return schedule.stop_headways(stop_times, t.trips, t.calendar_dates, resolve_day(day, stop_times, "feed_date"))


_CLOCK = "'^([0-9]{1,6}):([0-9][0-9]):([0-9][0-9])$'"


def seconds_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_matches({column}, {_CLOCK}) THEN "
        f"CAST(regexp_extract({column}, {_CLOCK}, 1) AS BIGINT) * 3600 + "
        f"CAST(regexp_extract({column}, {_CLOCK}, 2) AS BIGINT) * 60 + "
        f"CAST(regexp_extract({column}, {_CLOCK}, 3) AS BIGINT) END"
    )


STOP_HEADWAYS_SQL = """
WITH""" + RUNNING_SERVICES + """,
d AS (SELECT max(feed_date) AS day FROM stop_times),
l AS (SELECT max(feed_date) AS feed_date FROM stop_times, d WHERE feed_date <= d.day),
run_trips AS (
  SELECT DISTINCT t.trip_id FROM trips t, l, d
  JOIN running r ON r.feed_date = l.feed_date AND r.service_date = d.day
  WHERE t.feed_date = l.feed_date AND t.service_id = r.service_id
),
calls AS (
  SELECT st.stop_id, """ + seconds_sql("st.departure_time") + """ AS seconds
  FROM stop_times st, l
  WHERE st.feed_date = l.feed_date AND st.departure_time IS NOT NULL
    AND st.trip_id IN (SELECT trip_id FROM run_trips)
),
gaps AS (
  SELECT stop_id, max(seconds - prev) AS max_gap_seconds FROM (
    SELECT stop_id, seconds, lag(seconds) OVER (PARTITION BY stop_id ORDER BY seconds) AS prev
    FROM (SELECT DISTINCT stop_id, seconds FROM calls WHERE seconds IS NOT NULL)) GROUP BY stop_id
)
SELECT c.stop_id, count(*) AS departures, count(DISTINCT c.seconds) AS distinct_times, any_value(g.max_gap_seconds) AS max_gap_seconds
FROM calls c LEFT JOIN gaps g ON c.stop_id IS NOT DISTINCT FROM g.stop_id GROUP BY c.stop_id"""


def scheduled_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled run time of every trip in every load."""
    return schedule.scheduled_trip_duration(TableSet(spark, root).stop_times)


SCHEDULED_TRIP_DURATION_SQL = """
SELECT feed_date, trip_id, count(*) AS calls,
  min(""" + seconds_sql("departure_time") + """) AS first_departure,
  max(""" + seconds_sql("arrival_time") + """) AS last_arrival,
  max(""" + seconds_sql("arrival_time") + """) - min(""" + seconds_sql("departure_time") + """) AS duration_seconds
FROM stop_times GROUP BY feed_date, trip_id"""


def busiest_segments(spark: SparkSession, root: str, load_day=None) -> DataFrame:
    """Distinct trips over each pair of consecutive stops in one load (default: the latest)."""
    stop_times = TableSet(spark, root).stop_times
    day = resolve_day(load_day, stop_times, "feed_date")
    return schedule.busiest_segments(stop_times.where(stop_times["feed_date"] == day))


BUSIEST_SEGMENTS_SQL = """
WITH calls AS (
  SELECT trip_id, stop_id, stop_sequence FROM stop_times
  WHERE feed_date = (SELECT max(feed_date) FROM stop_times) AND stop_sequence IS NOT NULL
),
pairs AS (
  SELECT trip_id, stop_id AS from_stop_id,
    lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS to_stop_id,
    lead(stop_sequence) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS nxt
  FROM calls
)
SELECT from_stop_id, to_stop_id, count(DISTINCT trip_id) AS trips FROM pairs WHERE nxt IS NOT NULL GROUP BY ALL"""


def realtime_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's scheduled trips seen in its latest snapshot."""
    t = TableSet(spark, root)
    return schedule.realtime_coverage(t.stop_updates, t.trips, t.calendar_dates)


REALTIME_COVERAGE_SQL = """
WITH""" + RUNNING_SERVICES + """,
latest AS (
  SELECT s.* FROM stop_updates s
  JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
    ON s.date = x.date AND s.recuperation_date = x.m
),
days AS (SELECT DISTINCT date FROM latest),
day_loads AS (SELECT date, (SELECT max(feed_date) FROM trips WHERE feed_date <= date) AS feed_date FROM days),
sched AS (
  SELECT DISTINCT dl.date, t.trip_id FROM day_loads dl
  JOIN running r ON r.feed_date = dl.feed_date AND r.service_date = dl.date
  JOIN trips t ON t.feed_date = dl.feed_date AND t.service_id = r.service_id
),
agg AS (
  SELECT s.date, count(*) AS scheduled_trips,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM latest u WHERE u.date = s.date AND u.trip_id = s.trip_id)) AS covered_trips
  FROM sched s GROUP BY s.date
)
SELECT d.date, coalesce(a.scheduled_trips, 0) AS scheduled_trips, coalesce(a.covered_trips, 0) AS covered_trips,
       a.covered_trips::DOUBLE / a.scheduled_trips AS coverage
FROM days d LEFT JOIN agg a USING (date)"""


def schedule_deviation(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Realtime arrivals of a day against the scheduled arrival of the same trip and stop."""
    t = TableSet(spark, root)
    updates = t.stop_updates
    d = resolve_day(day, updates)
    return schedule.schedule_deviation(latest_snapshot_of_day(updates, d), in_effect(t.stop_times, d), d)


SCHEDULE_DEVIATION_SQL = """
WITH d AS (SELECT max(date) AS day FROM stop_updates),
upd AS (SELECT s.* FROM stop_updates s, d WHERE s.date = d.day),
latest AS (SELECT * FROM upd WHERE recuperation_date = (SELECT max(recuperation_date) FROM upd) AND arrival_time IS NOT NULL),
st AS (
  SELECT trip_id, stop_id, """ + seconds_sql("arrival_time") + """ AS secs FROM stop_times
  WHERE feed_date = (SELECT max(feed_date) FROM stop_times, d WHERE feed_date <= d.day)
),
j AS (
  SELECT u.trip_id, u.stop_id, u.arrival_time, u.arrival_delay,
    timezone('UTC', timezone('Europe/Paris', CAST(d.day AS TIMESTAMP))) + to_seconds(st.secs) AS on_day,
    timezone('UTC', timezone('Europe/Paris', CAST(d.day - INTERVAL 1 DAY AS TIMESTAMP))) + to_seconds(st.secs) AS before
  FROM latest u JOIN st ON u.trip_id = st.trip_id AND u.stop_id = st.stop_id, d
  WHERE st.secs IS NOT NULL
),
k AS (
  SELECT trip_id, stop_id, arrival_time, arrival_delay,
    CASE WHEN abs(epoch(arrival_time) - epoch(before)) < abs(epoch(arrival_time) - epoch(on_day)) THEN before ELSE on_day END AS scheduled_arrival
  FROM j
)
SELECT trip_id, stop_id, scheduled_arrival, arrival_time, arrival_delay,
  CAST(epoch(arrival_time) - epoch(scheduled_arrival) AS BIGINT) AS observed_delay FROM k"""


def timetable_changes(spark: SparkSession, root: str) -> DataFrame:
    """Trips added, removed or changed between consecutive trips loads."""
    return schedule.timetable_changes(TableSet(spark, root).trips)


TIMETABLE_CHANGES_SQL = """
WITH loads AS (SELECT feed_date, lag(feed_date) OVER (ORDER BY feed_date) AS prev FROM (SELECT DISTINCT feed_date FROM trips)),
cur AS (SELECT DISTINCT feed_date, trip_id, route_id, service_id, trip_headsign, direction_id, block_id FROM trips),
ids AS (SELECT DISTINCT feed_date, trip_id FROM trips),
added AS (
  SELECT l.feed_date, i.trip_id, 'added' AS change FROM loads l JOIN ids i ON i.feed_date = l.feed_date
  WHERE l.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.feed_date = l.prev AND p.trip_id IS NOT DISTINCT FROM i.trip_id)
),
removed AS (
  SELECT l.feed_date, p.trip_id, 'removed' AS change FROM loads l JOIN ids p ON p.feed_date = l.prev
  WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.feed_date = l.feed_date AND i.trip_id = p.trip_id)
),
both_ids AS (
  SELECT l.feed_date, l.prev, i.trip_id FROM loads l JOIN ids i ON i.feed_date = l.feed_date
  WHERE EXISTS (SELECT 1 FROM ids p WHERE p.feed_date = l.prev AND p.trip_id IS NOT DISTINCT FROM i.trip_id)
),
changed AS (
  SELECT b.feed_date, b.trip_id, 'changed' AS change FROM both_ids b
  WHERE EXISTS (
    (SELECT route_id, service_id, trip_headsign, direction_id, block_id FROM cur c WHERE c.feed_date = b.feed_date AND c.trip_id IS NOT DISTINCT FROM b.trip_id
     EXCEPT SELECT route_id, service_id, trip_headsign, direction_id, block_id FROM cur c WHERE c.feed_date = b.prev AND c.trip_id IS NOT DISTINCT FROM b.trip_id)
    UNION ALL
    (SELECT route_id, service_id, trip_headsign, direction_id, block_id FROM cur c WHERE c.feed_date = b.prev AND c.trip_id IS NOT DISTINCT FROM b.trip_id
     EXCEPT SELECT route_id, service_id, trip_headsign, direction_id, block_id FROM cur c WHERE c.feed_date = b.feed_date AND c.trip_id IS NOT DISTINCT FROM b.trip_id)
  )
)
SELECT * FROM added UNION ALL SELECT * FROM removed UNION ALL SELECT * FROM changed"""


def update_route_history(routes: DataFrame, history_root: str) -> DataFrame:
    """Bring the stored route history under ``history_root`` up to date with ``routes``.

    The history is stored as versions ``<history_root>/as_of=<load day>``. The first run
    builds it from all loads at once; later runs merge each newer load into the latest
    version, closing or extending rows and leaving earlier rows unchanged. Returns the
    latest version.
    """
    spark = routes.sparkSession
    versions = _stored_versions(spark, history_root)
    loads = [r.feed_date for r in routes.select("feed_date").distinct().orderBy("feed_date").collect()]
    if not versions:
        if not loads:
            return spark.createDataFrame([], schedule.dim_routes_history(routes).schema)
        _write_version(schedule.dim_routes_history(routes), history_root, loads[-1])
        versions = [loads[-1]]
    for load in [d for d in loads if d > versions[-1]]:
        current = spark.read.parquet(f"{history_root}/as_of={versions[-1]}")
        merged = schedule.merge_route_history(current, routes.where(F.col("feed_date") == load), load)
        _write_version(merged, history_root, load)
        versions.append(load)
    return spark.read.parquet(f"{history_root}/as_of={versions[-1]}")


def _write_version(history: DataFrame, history_root: str, load) -> None:
    history.write.mode("overwrite").parquet(f"{history_root}/as_of={load}")


def _stored_versions(spark: SparkSession, history_root: str) -> list:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(history_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    done = [n for n in names if n.startswith("as_of=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
        f"{history_root}/{n}/_SUCCESS"))]
    return sorted(dt.date.fromisoformat(n.split("=", 1)[1]) for n in done)


def dim_routes_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Route attribute versions with their validity periods across loads.

    The loads before the latest are stored in one pass; the latest is then merged into the
    stored history, as a daily job does.
    """
    routes = TableSet(spark, root).routes
    history_root = history_root or f"{fresh_root(spark, 'dim_routes_history')}/gold/dim_routes_history"
    latest = routes.select(F.max("feed_date")).scalar()
    update_route_history(routes.where(F.col("feed_date") < latest), history_root)
    return update_route_history(routes, history_root)


DIM_ROUTES_HISTORY_SQL = """
WITH loads AS (SELECT feed_date, row_number() OVER (ORDER BY feed_date) AS n, lead(feed_date) OVER (ORDER BY feed_date) AS nxt
               FROM (SELECT DISTINCT feed_date FROM routes)),
v AS (SELECT DISTINCT route_id, agency_id, route_short_name, route_long_name, route_type, route_color, feed_date FROM routes),
i AS (
  SELECT v.*, l.n, l.n - row_number() OVER (
    PARTITION BY route_id, agency_id, route_short_name, route_long_name, route_type, route_color ORDER BY l.n) AS island
  FROM v JOIN loads l USING (feed_date)
),
runs AS (
  SELECT route_id, agency_id, route_short_name, route_long_name, route_type, route_color,
         min(feed_date) AS valid_from, max(n) AS last_n
  FROM i GROUP BY route_id, agency_id, route_short_name, route_long_name, route_type, route_color, island
)
SELECT r.route_id, r.agency_id, r.route_short_name, r.route_long_name, r.route_type, r.route_color, r.valid_from, l.nxt AS valid_to
FROM runs r JOIN loads l ON l.n = r.last_n"""


def stop_dwell_overrun(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Observed against scheduled dwell per stop for one day's latest snapshot."""
    t = TableSet(spark, root)
    updates = t.stop_updates
    d = resolve_day(day, updates)
    return schedule.stop_dwell_overrun(latest_snapshot_of_day(updates, d), in_effect(t.stop_times, d))


STOP_DWELL_OVERRUN_SQL = """
WITH d AS (SELECT max(date) AS day FROM stop_updates),
upd AS (SELECT s.* FROM stop_updates s, d WHERE s.date = d.day),
latest AS (SELECT * FROM upd WHERE recuperation_date = (SELECT max(recuperation_date) FROM upd)
           AND arrival_time IS NOT NULL AND departure_time IS NOT NULL),
st AS (
  SELECT trip_id, stop_id, (""" + seconds_sql("departure_time") + ") - (" + seconds_sql("arrival_time") + """) AS sched
  FROM stop_times WHERE feed_date = (SELECT max(feed_date) FROM stop_times, d WHERE feed_date <= d.day)
)
SELECT u.stop_id, count(*) AS calls,
  avg(epoch(u.departure_time) - epoch(u.arrival_time)) AS mean_observed_dwell,
  avg(st.sched) AS mean_scheduled_dwell,
  avg(epoch(u.departure_time) - epoch(u.arrival_time) - st.sched) AS mean_overrun
FROM latest u JOIN st ON u.trip_id = st.trip_id AND u.stop_id = st.stop_id
WHERE st.sched IS NOT NULL GROUP BY u.stop_id"""


def delay_propagation_by_block(spark: SparkSession, root: str, day=None) -> DataFrame:
    """For one day: each trip's final delay and the next trip of its vehicle block's first delay.

    Without a day, the latest day whose scheduled trips appear in its realtime snapshot is
    used: a day holding only a late-evening snapshot reports the previous service day's
    trips, and its own blocks would have no reports.
    """
    from railyard.operators import analytics, forecast, warehouse

    t = TableSet(spark, root)
    updates = t.stop_updates
    if day is None:
        coverage = schedule.realtime_coverage(updates, t.trips, t.calendar_dates)
        day = coverage.where(F.col("covered_trips") > 0).select(F.max("date")).first()[0]
    day = known_day(day, updates)
    stop_times = t.stop_times
    load = known_day(None, stop_times.where(F.col("feed_date") <= F.lit(day)), "feed_date")
    day_loads = spark.createDataFrame([(day, load)], "service_date date, feed_date date")
    running = schedule.scheduled_trips_by_day(day_loads, t.trips, t.calendar_dates).select("trip_id")
    trips_of_load = t.trips.where(F.col("feed_date") == F.lit(str(load)).cast("date"))
    running_trips = trips_of_load.join(running.distinct(), "trip_id", "left_semi")
    sequence = schedule.block_trip_sequence(stop_times.where(F.col("feed_date") == F.lit(str(load)).cast("date")),
                                            running_trips)
    fact = warehouse.fact_train_trips(updates, t.trips, day)
    outcomes = forecast.trip_outcomes(fact)
    return schedule.delay_propagation_by_block(
        sequence, outcomes.select("trip_id", "final_delay"), outcomes.select("trip_id", "first_delay")
    )


DELAY_PROPAGATION_BY_BLOCK_SQL = """
WITH""" + RUNNING_SERVICES + """,
cov_latest AS (
  SELECT s.* FROM stop_updates s
  JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
    ON s.date = x.date AND s.recuperation_date = x.m
),
cov_days AS (SELECT DISTINCT date FROM cov_latest),
cov_loads AS (SELECT date, (SELECT max(feed_date) FROM trips WHERE feed_date <= date) AS feed_date FROM cov_days),
covered AS (
  SELECT DISTINCT cl.date FROM cov_loads cl
  JOIN running r ON r.feed_date = cl.feed_date AND r.service_date = cl.date
  JOIN trips t ON t.feed_date = cl.feed_date AND t.service_id = r.service_id
  WHERE EXISTS (SELECT 1 FROM cov_latest u WHERE u.date = cl.date AND u.trip_id = t.trip_id)
),
d AS (SELECT max(date) AS day FROM covered),
l AS (SELECT max(feed_date) AS feed_date FROM stop_times, d WHERE feed_date <= d.day),
lt AS (SELECT max(feed_date) AS feed_date FROM trips, d WHERE feed_date <= d.day),
run AS (
  SELECT DISTINCT t.trip_id FROM trips t, l, d
  JOIN running r ON r.feed_date = l.feed_date AND r.service_date = d.day
  WHERE t.feed_date = l.feed_date AND t.service_id = r.service_id
),
blocks AS (SELECT DISTINCT t.block_id, t.trip_id FROM trips t, l WHERE t.feed_date = l.feed_date
           AND t.block_id IS NOT NULL AND t.trip_id IN (SELECT trip_id FROM run)),
bounds AS (
  SELECT trip_id, min(""" + seconds_sql("departure_time") + """) AS first_departure,
         max(""" + seconds_sql("arrival_time") + """) AS last_arrival
  FROM stop_times, l WHERE stop_times.feed_date = l.feed_date AND trip_id IN (SELECT trip_id FROM run) GROUP BY trip_id
),
seq AS (SELECT b.block_id, b.trip_id, x.first_departure, x.last_arrival FROM blocks b JOIN bounds x USING (trip_id)),
pairs AS (
  SELECT block_id, trip_id,
    lead(trip_id) OVER (PARTITION BY block_id ORDER BY first_departure NULLS LAST, trip_id) AS next_trip_id,
    lead(first_departure) OVER (PARTITION BY block_id ORDER BY first_departure NULLS LAST, trip_id) - last_arrival AS turnaround_seconds
  FROM seq
),
upd AS (SELECT s.* FROM stop_updates s, d WHERE s.date = d.day),
latest AS (SELECT * FROM upd WHERE recuperation_date = (SELECT max(recuperation_date) FROM upd)),
fact AS (SELECT u.trip_id, t.route_id, u.arrival_time, u.arrival_delay AS trip_delay
         FROM latest u JOIN trips t ON u.trip_id = t.trip_id, lt WHERE t.feed_date = lt.feed_date),
finals AS (SELECT trip_id, avg(trip_delay) AS final_delay FROM fact f WHERE arrival_time IS NOT NULL
           AND arrival_time = (SELECT max(arrival_time) FROM fact g WHERE g.trip_id = f.trip_id) GROUP BY trip_id),
firsts AS (SELECT trip_id, avg(trip_delay) AS first_delay FROM fact f WHERE arrival_time IS NOT NULL
           AND arrival_time = (SELECT min(arrival_time) FROM fact g WHERE g.trip_id = f.trip_id) GROUP BY trip_id)
SELECT p.block_id, p.trip_id, p.next_trip_id, p.turnaround_seconds, f.final_delay, n.first_delay AS next_first_delay,
       greatest(f.final_delay - p.turnaround_seconds, 0.0) AS unabsorbed_delay
FROM pairs p JOIN finals f ON f.trip_id = p.trip_id JOIN firsts n ON n.trip_id = p.next_trip_id
WHERE p.next_trip_id IS NOT NULL"""


def late_trip_share_by_hour(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Share of trips ending over five minutes late, per route and local hour of departure."""
    last_stops = last_stop_per_trip(gold.all_facts(spark, root, first, last), ("date", "trip_id"))
    return schedule.late_trip_share_by_hour(last_stops, TableSet(spark, root).stop_times)


LATE_TRIP_SHARE_BY_HOUR_SQL = gold.FACTS_OF_ALL_DAYS + """,
ended AS (SELECT date, trip_id, route_id, coalesce(bool_or(trip_delay > 300), false) AS late FROM last_stops GROUP BY ALL),
starts AS (
  SELECT feed_date, trip_id, min(""" + seconds_sql("departure_time") + """) AS secs FROM stop_times GROUP BY ALL
),
hours AS (
  SELECT e.*, CAST(s.secs // 3600 % 24 AS INT) AS departure_hour FROM ended e
  LEFT JOIN starts s ON s.trip_id = e.trip_id
    AND s.feed_date = (SELECT max(feed_date) FROM stop_times WHERE feed_date <= e.date)
)
SELECT route_id, departure_hour, count(*) AS trips, count(*) FILTER (WHERE late) AS late_trips,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS late_share
FROM hours GROUP BY ALL"""


def route_stop_patterns(spark: SparkSession, root: str, load_day=None) -> DataFrame:
    """Distinct stopping patterns of each route in one timetable load (default: the latest)."""
    t = TableSet(spark, root)
    load = resolve_day(load_day, t.trips, "feed_date")
    return schedule.route_stop_patterns(t.trips.where(F.col("feed_date") == load), t.stop_times.where(F.col("feed_date") == load))


ROUTE_STOP_PATTERNS_SQL = """
WITH l AS (SELECT max(feed_date) AS load FROM trips),
calls AS (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times, l WHERE feed_date = load),
patterns AS (
  SELECT trip_id, CASE WHEN count(DISTINCT stop_sequence) = count(*) THEN list(stop_id ORDER BY stop_sequence) END AS stops
  FROM calls GROUP BY trip_id
)
SELECT route_id, stops, count(DISTINCT t.trip_id) AS trips
FROM trips t JOIN l ON feed_date = load JOIN patterns p ON p.trip_id = t.trip_id GROUP BY ALL"""
