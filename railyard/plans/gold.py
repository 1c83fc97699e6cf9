"""Table-level jobs over the silver tables of one data root: dimensions, fact and delay metrics.

Each job takes the Spark session and the root holding the tables (``<root>/<name>.parquet``)
and returns a DataFrame. Day parameters default to the most recent day of the input and
ranges to every day present. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.columns import split_terminals
from railyard.operators import analytics, quality, warehouse
from railyard.plans.defaults import known_day, resolve_day
from railyard.sources.tables import (
    TableSet,
    day_partition,
    in_effect,
    latest_snapshot_of_day,
    latest_snapshots,
    restrict_days,
)

# SQL building blocks: the latest day, its latest snapshot, the trips in effect and the fact.
_FACT_OF_LATEST_DAY = """
WITH d AS (SELECT max(date) AS day FROM stop_updates),
upd AS (SELECT s.* FROM stop_updates s, d WHERE s.date = d.day),
latest AS (SELECT * FROM upd WHERE recuperation_date = (SELECT max(recuperation_date) FROM upd)),
tr AS (SELECT * FROM trips WHERE feed_date = (SELECT max(feed_date) FROM trips, d WHERE feed_date <= d.day)),
fact AS (
  SELECT u.trip_id, t.route_id, u.arrival_time, u.arrival_delay AS trip_delay, u.recuperation_date, u.date
  FROM latest u JOIN tr t ON u.trip_id = t.trip_id
)"""

FACTS_OF_ALL_DAYS = """
WITH latest AS (
  SELECT s.* FROM stop_updates s
  JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
    ON s.date = x.date AND s.recuperation_date = x.m
),
loads AS (
  SELECT d.date, (SELECT max(feed_date) FROM trips WHERE feed_date <= d.date) AS feed_date
  FROM (SELECT DISTINCT date FROM latest) d
),
facts AS (
  SELECT u.trip_id, t.route_id, u.arrival_time, u.arrival_delay AS trip_delay, u.recuperation_date, u.date
  FROM latest u JOIN loads l ON u.date = l.date
  JOIN trips t ON t.feed_date = l.feed_date AND t.trip_id = u.trip_id
),
last_stops AS (
  SELECT * FROM facts f WHERE trip_id IS NOT NULL AND arrival_time = (
    SELECT max(arrival_time) FROM facts g WHERE g.date = f.date AND g.trip_id = f.trip_id)
)"""

_DIM_ROUTES_OF_LATEST_DAY = """
dr AS (
  SELECT route_id, route_short_name, route_long_name,
         split_part(route_long_name, ' - ', 1) AS terminal_station_1,
         split_part(route_long_name, ' - ', 2) AS terminal_station_2
  FROM routes WHERE feed_date = (SELECT max(feed_date) FROM routes, d WHERE feed_date <= d.day)
)"""


def _tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def fact_of_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The fact of ``day``: updates of its latest snapshot joined to the trips in effect."""
    t = _tables(spark, root)
    updates = t.stop_updates
    return warehouse.fact_train_trips(updates, t.trips, resolve_day(day, updates))


FACT_TRAIN_TRIPS_SQL = _FACT_OF_LATEST_DAY + "\nSELECT * FROM fact"


def train_delay(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Mean delay at each trip's last reported arrival, per route, for one day."""
    return analytics.train_delay(fact_of_day(spark, root, day))


TRAIN_DELAY_SQL = _FACT_OF_LATEST_DAY + """
SELECT route_id, avg(trip_delay) AS mean_delay FROM fact f
WHERE trip_id IS NOT NULL
  AND arrival_time = (SELECT max(arrival_time) FROM fact g WHERE g.trip_id = f.trip_id)
GROUP BY route_id"""


def last_stop_per_trip(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Each trip's fact rows at its latest reported arrival, ties and repeats kept."""
    return analytics.last_stop_per_trip(fact_of_day(spark, root, day))


LAST_STOP_PER_TRIP_SQL = _FACT_OF_LATEST_DAY + """
SELECT * FROM fact f
WHERE trip_id IS NOT NULL
  AND arrival_time = (SELECT max(arrival_time) FROM fact g WHERE g.trip_id = f.trip_id)"""


def max_arrival_per_trip(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Latest non-NULL arrival of each trip in a day's fact."""
    return analytics.max_arrival_per_trip(fact_of_day(spark, root, day))


MAX_ARRIVAL_PER_TRIP_SQL = _FACT_OF_LATEST_DAY + """
SELECT trip_id, max(arrival_time) AS max_arrival_time FROM fact GROUP BY trip_id"""


def join_updates_trips(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Each update of a day's latest snapshot with its trip's route and direction."""
    t = _tables(spark, root)
    updates = t.stop_updates
    return warehouse.join_updates_trips(updates, t.trips, resolve_day(day, updates))


JOIN_UPDATES_TRIPS_SQL = _FACT_OF_LATEST_DAY + """
SELECT u.*, t.route_id, t.direction_id FROM latest u JOIN tr t ON u.trip_id = t.trip_id"""


def _dim_routes_for_updates_day(t: TableSet, day) -> DataFrame:
    return warehouse.dim_routes(t.routes, resolve_day(day, t.stop_updates))


def join_fact_routes(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Each fact row of a day with its route's long name."""
    t = _tables(spark, root)
    return warehouse.join_fact_routes(fact_of_day(spark, root, day), _dim_routes_for_updates_day(t, day))


JOIN_FACT_ROUTES_SQL = _FACT_OF_LATEST_DAY + "," + _DIM_ROUTES_OF_LATEST_DAY + """
SELECT f.trip_id, f.route_id, r.route_long_name, f.arrival_time, f.trip_delay, f.date
FROM fact f JOIN dr r ON f.route_id = r.route_id"""


def mean_delay_by_route_name(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Mean delay over every stop update of a day per route name."""
    t = _tables(spark, root)
    return analytics.mean_delay_by_route_name(fact_of_day(spark, root, day), _dim_routes_for_updates_day(t, day))


MEAN_DELAY_BY_ROUTE_NAME_SQL = _FACT_OF_LATEST_DAY + "," + _DIM_ROUTES_OF_LATEST_DAY + """
SELECT r.route_long_name, avg(f.trip_delay) AS mean_trip_delay
FROM fact f JOIN dr r ON f.route_id = r.route_id GROUP BY r.route_long_name"""


def route_delay_ranking(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Mean delay over all stop updates per route name over days ``first`` to ``last``, worst first.

    The route names are those of the routes in effect on the last day.
    """
    t = _tables(spark, root)
    updates = t.stop_updates
    facts = warehouse.facts_for_days(updates, t.trips, first, last)
    last_day = resolve_day(last, restrict_days(updates, first, None))
    by_name = analytics.mean_delay_by_route_name(facts, warehouse.dim_routes(t.routes, last_day))
    return analytics.rank_worst_first(by_name)


ROUTE_DELAY_RANKING_SQL = FACTS_OF_ALL_DAYS + """,
d AS (SELECT max(date) AS day FROM stop_updates),""" + _DIM_ROUTES_OF_LATEST_DAY + """
SELECT r.route_long_name, avg(f.trip_delay) AS mean_trip_delay
FROM facts f JOIN dr r ON f.route_id = r.route_id
GROUP BY r.route_long_name ORDER BY mean_trip_delay DESC NULLS LAST, route_long_name"""


def dim_routes(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The route dimension of a day (default: the latest routes load)."""
    routes = _tables(spark, root).routes
    return warehouse.dim_routes(routes, resolve_day(day, routes, "feed_date"))


_DIM_ROUTES_LATEST_LOAD = """
WITH dr AS (
  SELECT route_id, route_short_name, route_long_name,
         split_part(route_long_name, ' - ', 1) AS terminal_station_1,
         split_part(route_long_name, ' - ', 2) AS terminal_station_2
  FROM routes WHERE feed_date = (SELECT max(feed_date) FROM routes)
)"""

DIM_ROUTES_SQL = _DIM_ROUTES_LATEST_LOAD + "\nSELECT * FROM dr"


def dim_trips(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The trip dimension of a day (default: the latest trips load)."""
    trips = _tables(spark, root).trips
    return warehouse.dim_trips(trips, resolve_day(day, trips, "feed_date"))


DIM_TRIPS_SQL = """
SELECT trip_id, route_id, direction_id FROM trips WHERE feed_date = (SELECT max(feed_date) FROM trips)"""


def check_unique(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Route ids occurring more than once in a day's route dimension."""
    return quality.check_unique(dim_routes(spark, root, day))


CHECK_UNIQUE_SQL = _DIM_ROUTES_LATEST_LOAD + """
SELECT route_id, count(*) AS occurrences FROM dr WHERE route_id IS NOT NULL
GROUP BY route_id HAVING count(*) > 1"""


def check_not_null(spark: SparkSession, root: str, day=None) -> DataFrame:
    """NULL counts of the route dimension's id and both terminal columns."""
    return quality.check_not_null(dim_routes(spark, root, day))


CHECK_NOT_NULL_SQL = _DIM_ROUTES_LATEST_LOAD + """
SELECT 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS null_rows FROM dr
UNION ALL SELECT 'terminal_station_1', count(*) FILTER (WHERE terminal_station_1 IS NULL) FROM dr
UNION ALL SELECT 'terminal_station_2', count(*) FILTER (WHERE terminal_station_2 IS NULL) FROM dr"""


def split_terminals_of_routes(spark: SparkSession, root: str) -> DataFrame:
    """First and second terminal station of every route name of every load."""
    routes = _tables(spark, root).routes
    return routes.select("route_id", "feed_date", *split_terminals("route_long_name"))


SPLIT_TERMINALS_SQL = """
SELECT route_id, feed_date, split_part(route_long_name, ' - ', 1) AS terminal_station_1,
       split_part(route_long_name, ' - ', 2) AS terminal_station_2
FROM routes"""


def scan_day_partition(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Every stop-update row of one day, from all its snapshots."""
    updates = _tables(spark, root).stop_updates
    return day_partition(updates, resolve_day(day, updates))


SCAN_DAY_PARTITION_SQL = "SELECT * FROM stop_updates WHERE date = (SELECT max(date) FROM stop_updates)"


def latest_timetable(spark: SparkSession, root: str, day=None, table: str = "trips") -> DataFrame:
    """The copy of a timetable table from the latest load on or before ``day``."""
    t = _tables(spark, root)
    rows = t[table]
    return in_effect(rows, resolve_day(day, t.stop_updates))


LATEST_TIMETABLE_SQL = """
SELECT * FROM trips WHERE feed_date = (
  SELECT max(feed_date) FROM trips WHERE feed_date <= (SELECT max(date) FROM stop_updates))"""


def latest_snapshot_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest snapshot of each day."""
    return latest_snapshots(_tables(spark, root).stop_updates)


LATEST_SNAPSHOT_PER_DAY_SQL = """
SELECT s.* FROM stop_updates s
JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
  ON s.date = x.date AND s.recuperation_date = x.m"""


def dedupe_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stop-update rows with their copy counts."""
    return quality.dedupe_stop_updates(_tables(spark, root).stop_updates)


DEDUPE_STOP_UPDATES_SQL = """
SELECT trip_id, stop_id, departure_time, departure_delay, arrival_time, arrival_delay,
       recuperation_date, date, count(*) AS copies
FROM stop_updates GROUP BY ALL"""


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, trips covered and mean delay of each stored snapshot."""
    return quality.snapshot_summary(_tables(spark, root).stop_updates)


SNAPSHOT_SUMMARY_SQL = """
SELECT date, recuperation_date, count(*) AS updates, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE arrival_time IS NULL) AS null_arrivals,
       avg(arrival_delay) AS mean_arrival_delay
FROM stop_updates GROUP BY date, recuperation_date"""


def update_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious stop updates per day."""
    return quality.update_sanity_report(_tables(spark, root).stop_updates)


UPDATE_SANITY_REPORT_SQL = """
SELECT date, count(*) AS rows,
  count(*) FILTER (WHERE arrival_time IS NULL) AS null_arrival,
  count(*) FILTER (WHERE departure_time IS NULL) AS null_departure,
  count(*) FILTER (WHERE stop_id = '') AS empty_stop,
  count(*) FILTER (WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL
                   AND departure_time < arrival_time) AS departs_before_arrival,
  count(*) FILTER (WHERE abs(arrival_delay) > 3600 OR abs(departure_delay) > 3600) AS big_delay
FROM stop_updates GROUP BY date"""


def all_facts(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The union of the daily facts of every day from ``first`` to ``last``."""
    t = _tables(spark, root)
    return warehouse.facts_for_days(t.stop_updates, t.trips, first, last)


ALL_FACTS_SQL = FACTS_OF_ALL_DAYS + "\nSELECT trip_id, route_id, arrival_time, trip_delay, recuperation_date, date FROM facts"


def daily_route_delay(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """``train_delay`` of every day at once, one row per day and route."""
    return analytics.daily_route_delay(all_facts(spark, root, first, last))


DAILY_ROUTE_DELAY_SQL = FACTS_OF_ALL_DAYS + """
SELECT date, route_id, avg(trip_delay) AS mean_delay FROM last_stops GROUP BY date, route_id"""


def route_delay_trend(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Day-to-day change of each route's last-stop mean delay."""
    return analytics.route_delay_trend(daily_route_delay(spark, root, first, last))


ROUTE_DELAY_TREND_SQL = FACTS_OF_ALL_DAYS + """,
daily AS (SELECT date, route_id, avg(trip_delay) AS mean_delay FROM last_stops GROUP BY date, route_id)
SELECT date, route_id, mean_delay,
  lag(date) OVER (PARTITION BY route_id ORDER BY date) AS previous_date,
  mean_delay - lag(mean_delay) OVER (PARTITION BY route_id ORDER BY date) AS change
FROM daily"""


def _last_stops_over_days(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    return analytics.last_stop_per_trip(all_facts(spark, root, first, last), ("date", "trip_id"))


def route_on_time_share(spark: SparkSession, root: str, first=None, last=None,
                        threshold_seconds: int = 300) -> DataFrame:
    """Share of last-stop rows per route within ``threshold_seconds`` of schedule."""
    return analytics.route_on_time_share(_last_stops_over_days(spark, root, first, last), threshold_seconds)


ROUTE_ON_TIME_SHARE_SQL = FACTS_OF_ALL_DAYS + """
SELECT route_id, count(*) AS last_stop_rows, count(*) FILTER (WHERE trip_delay <= 300) AS on_time_rows,
       (count(*) FILTER (WHERE trip_delay <= 300))::DOUBLE / count(*) AS on_time_share
FROM last_stops GROUP BY route_id"""


def route_delay_percentiles(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Median and 90th percentile of the last-stop delay per route."""
    return analytics.route_delay_percentiles(_last_stops_over_days(spark, root, first, last))


def approx_distinct_trips(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Estimated distinct trips per day and route in the fact."""
    return analytics.approx_distinct_trips(all_facts(spark, root, first, last))


def delay_histogram(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Arrival delays per route in five-minute buckets."""
    return analytics.delay_histogram(all_facts(spark, root, first, last))


DELAY_HISTOGRAM_SQL = FACTS_OF_ALL_DAYS + """
SELECT route_id, CAST(floor(trip_delay / 300) AS BIGINT) * 300 AS bucket_start, count(*) AS rows
FROM facts WHERE arrival_time IS NOT NULL GROUP BY ALL"""


def delay_by_local_hour(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Mean arrival delay per route and local hour of arrival."""
    return analytics.delay_by_local_hour(all_facts(spark, root, first, last))


DELAY_BY_LOCAL_HOUR_SQL = FACTS_OF_ALL_DAYS + """
SELECT route_id,
  CAST(hour(timezone('Europe/Paris', timezone('UTC', arrival_time))) AS INTEGER) AS local_hour,
  count(*) AS rows, avg(trip_delay) AS mean_delay
FROM facts WHERE arrival_time IS NOT NULL GROUP BY ALL"""


def delay_by_stop(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Mean arrival delay per stop over a range of days, with the stop's name."""
    t = _tables(spark, root)
    updates = restrict_days(t.stop_updates, first, last)
    last_day = resolve_day(last, updates)
    return analytics.delay_by_stop(latest_snapshots(updates), in_effect(t.stops, last_day))


DELAY_BY_STOP_SQL = """
WITH latest AS (
  SELECT s.* FROM stop_updates s
  JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
    ON s.date = x.date AND s.recuperation_date = x.m
),
per_stop AS (
  SELECT stop_id, count(*) AS updates, avg(arrival_delay) AS mean_arrival_delay FROM latest
  WHERE arrival_time IS NOT NULL AND stop_id <> '' GROUP BY stop_id
),
names AS (
  SELECT stop_id, min(stop_name) AS stop_name FROM stops
  WHERE feed_date = (SELECT max(feed_date) FROM stops WHERE feed_date <= (SELECT max(date) FROM stop_updates))
  GROUP BY stop_id
)
SELECT p.stop_id, n.stop_name, p.updates, p.mean_arrival_delay FROM per_stop p LEFT JOIN names n USING (stop_id)"""


def trip_delay_gain(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Delay gained by each trip between its first and last reported arrival in a day."""
    updates = _tables(spark, root).stop_updates
    return analytics.trip_delay_gain(latest_snapshot_of_day(updates, resolve_day(day, updates)))


TRIP_DELAY_GAIN_SQL = """
WITH d AS (SELECT max(date) AS day FROM stop_updates),
upd AS (SELECT s.* FROM stop_updates s, d WHERE s.date = d.day),
rows AS (SELECT * FROM upd WHERE recuperation_date = (SELECT max(recuperation_date) FROM upd)
         AND arrival_time IS NOT NULL),
b AS (SELECT trip_id, min(arrival_time) AS a0, max(arrival_time) AS a1, count(*) AS stops FROM rows GROUP BY trip_id)
SELECT r.trip_id,
  avg(r.arrival_delay) FILTER (WHERE r.arrival_time = b.a0) AS first_delay,
  avg(r.arrival_delay) FILTER (WHERE r.arrival_time = b.a1) AS last_delay,
  avg(r.arrival_delay) FILTER (WHERE r.arrival_time = b.a1) - avg(r.arrival_delay) FILTER (WHERE r.arrival_time = b.a0) AS gain,
  any_value(b.stops) AS stops
FROM rows r JOIN b USING (trip_id) GROUP BY r.trip_id"""


def worst_trips_per_route(spark: SparkSession, root: str, day=None, k: int = 3) -> DataFrame:
    """The ``k`` trips of each route with the largest final delay on a day."""
    return analytics.worst_trips_per_route(analytics.last_stop_per_trip(fact_of_day(spark, root, day)), k)


WORST_TRIPS_PER_ROUTE_SQL = _FACT_OF_LATEST_DAY + """,
ls AS (SELECT * FROM fact f WHERE trip_id IS NOT NULL
       AND arrival_time = (SELECT max(arrival_time) FROM fact g WHERE g.trip_id = f.trip_id)),
fin AS (SELECT route_id, trip_id, avg(trip_delay) AS final_delay FROM ls GROUP BY route_id, trip_id),
ranked AS (SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY final_delay DESC NULLS LAST, trip_id) AS rank,
                  trip_id, final_delay FROM fin)
SELECT route_id, rank, trip_id, final_delay FROM ranked WHERE rank <= 3"""


def orphan_updates(spark: SparkSession, root: str) -> DataFrame:
    """Realtime trips unknown to the timetable in effect, per day."""
    t = _tables(spark, root)
    return quality.orphan_updates(t.stop_updates, t.trips)


ORPHAN_UPDATES_SQL = """
WITH latest AS (
  SELECT s.* FROM stop_updates s
  JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
    ON s.date = x.date AND s.recuperation_date = x.m
),
loads AS (SELECT d.date, (SELECT max(feed_date) FROM trips WHERE feed_date <= d.date) AS feed_date
          FROM (SELECT DISTINCT date FROM latest) d)
SELECT u.date, u.trip_id, count(*) AS update_rows
FROM latest u JOIN loads l ON u.date = l.date
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.feed_date = l.feed_date AND t.trip_id = u.trip_id)
GROUP BY u.date, u.trip_id"""


def unscheduled_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Updates at stops that the trip's schedule in effect does not call at."""
    t = _tables(spark, root)
    return quality.unscheduled_stop_updates(t.stop_updates, t.stop_times)


UNSCHEDULED_STOP_UPDATES_SQL = """
WITH latest AS (
  SELECT s.* FROM stop_updates s
  JOIN (SELECT date, max(recuperation_date) AS m FROM stop_updates GROUP BY date) x
    ON s.date = x.date AND s.recuperation_date = x.m
),
loads AS (SELECT d.date, (SELECT max(feed_date) FROM stop_times WHERE feed_date <= d.date) AS feed_date
          FROM (SELECT DISTINCT date FROM latest) d)
SELECT u.date, u.trip_id, u.stop_id
FROM latest u JOIN loads l ON u.date = l.date
WHERE EXISTS (SELECT 1 FROM stop_times st WHERE st.feed_date = l.feed_date AND st.trip_id = u.trip_id)
  AND NOT EXISTS (SELECT 1 FROM stop_times st WHERE st.feed_date = l.feed_date AND st.trip_id = u.trip_id
                  AND st.stop_id = u.stop_id)"""


def timetable_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Broken references within each timetable load."""
    t = _tables(spark, root)
    return quality.timetable_integrity(t.routes, t.trips, t.stops, t.stop_times, t.calendar_dates, t.transfers)


TIMETABLE_INTEGRITY_SQL = """
WITH loads AS (SELECT DISTINCT feed_date FROM trips),
c AS (
  SELECT 'trip_route' AS check_name, t.feed_date, count(*) AS n FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.feed_date = t.feed_date AND r.route_id = t.route_id) GROUP BY ALL
  UNION ALL
  SELECT 'trip_service', t.feed_date, count(*) FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM calendar_dates c WHERE c.feed_date = t.feed_date AND c.service_id = t.service_id) GROUP BY ALL
  UNION ALL
  SELECT 'call_trip', s.feed_date, count(*) FROM stop_times s
  WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.feed_date = s.feed_date AND t.trip_id = s.trip_id) GROUP BY ALL
  UNION ALL
  SELECT 'call_stop', s.feed_date, count(*) FROM stop_times s
  WHERE NOT EXISTS (SELECT 1 FROM stops p WHERE p.feed_date = s.feed_date AND p.stop_id = s.stop_id) GROUP BY ALL
  UNION ALL
  SELECT 'transfer_stop', x.feed_date, count(*) FROM transfers x
  WHERE NOT EXISTS (SELECT 1 FROM stops p WHERE p.feed_date = x.feed_date AND p.stop_id = x.from_stop_id)
     OR NOT EXISTS (SELECT 1 FROM stops p WHERE p.feed_date = x.feed_date AND p.stop_id = x.to_stop_id) GROUP BY ALL
),
grid AS (SELECT feed_date, unnest(['trip_route', 'trip_service', 'call_trip', 'call_stop', 'transfer_stop']) AS check_name FROM loads)
SELECT g.feed_date, g.check_name, coalesce(c.n, 0) AS failing_rows
FROM grid g LEFT JOIN c ON g.feed_date = c.feed_date AND g.check_name = c.check_name"""


def route_delay_by_direction(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Last-stop mean delay per route and direction for one day."""
    return analytics.route_delay_by_direction(join_updates_trips(spark, root, day))


ROUTE_DELAY_BY_DIRECTION_SQL = _FACT_OF_LATEST_DAY + """,
j AS (SELECT u.trip_id, t.route_id, t.direction_id, u.arrival_time, u.arrival_delay AS trip_delay
      FROM latest u JOIN tr t ON u.trip_id = t.trip_id)
SELECT route_id, direction_id, count(*) AS last_stop_rows, avg(trip_delay) AS mean_delay FROM j f
WHERE trip_id IS NOT NULL AND arrival_time = (SELECT max(arrival_time) FROM j g WHERE g.trip_id = f.trip_id)
GROUP BY route_id, direction_id"""


def delay_change_by_segment(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Mean delay change between consecutive reported stops, per stop pair, for one day."""
    updates = _tables(spark, root).stop_updates
    return analytics.delay_change_by_segment(latest_snapshot_of_day(updates, resolve_day(day, updates)))


DELAY_CHANGE_BY_SEGMENT_SQL = """
WITH d AS (SELECT max(date) AS day FROM stop_updates),
upd AS (SELECT s.* FROM stop_updates s, d WHERE s.date = d.day),
rows AS (SELECT DISTINCT * FROM upd WHERE recuperation_date = (SELECT max(recuperation_date) FROM upd)
         AND arrival_time IS NOT NULL AND stop_id <> ''),
p AS (
  SELECT stop_id AS from_stop_id,
    lead(stop_id) OVER (PARTITION BY trip_id ORDER BY arrival_time, stop_id) AS to_stop_id,
    lead(arrival_delay) OVER (PARTITION BY trip_id ORDER BY arrival_time, stop_id) - arrival_delay AS change
  FROM rows
)
SELECT from_stop_id, to_stop_id, count(*) AS segments, avg(change) AS mean_delay_change
FROM p WHERE to_stop_id IS NOT NULL GROUP BY ALL"""


def _gold_root(spark: SparkSession, out_root: str | None, name: str) -> str:
    from railyard.session import fresh_root

    return f"{out_root or fresh_root(spark, name)}/gold"


def publish_train_delay(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Compute ``train_delay`` of a day, replace the gold table with it and read it back."""
    from railyard import schemas
    from railyard.sinks.writes import replace_table

    path = f"{_gold_root(spark, out_root, 'train_delay')}/train_delay"
    replace_table(train_delay(spark, root, day), path)
    return spark.read.schema(schemas.TRAIN_DELAY).parquet(path)


def publish_fact(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Build the fact of a day, replace that day's partition of the gold fact, read it back."""
    from railyard import schemas
    from railyard.sinks.writes import read_partitioned, replace_partitions

    updates = _tables(spark, root).stop_updates
    day = known_day(day, updates)
    path = f"{_gold_root(spark, out_root, 'fact_train_trips')}/fact_train_trips"
    replace_partitions(fact_of_day(spark, root, day), path, days=[day])
    return read_partitioned(spark, path, schemas.FACT_TRAIN_TRIPS).where(F.col("date") == F.lit(str(day)).cast("date"))


def publish_dim_routes(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Build the route dimension of a day, replace the gold table with it and read it back."""
    from railyard import schemas
    from railyard.sinks.writes import replace_table

    path = f"{_gold_root(spark, out_root, 'dim_routes')}/dim_routes"
    replace_table(dim_routes(spark, root, day), path)
    return spark.read.schema(schemas.DIM_ROUTES).parquet(path)


def publish_dim_trips(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Build the trip dimension of a day, replace the gold table with it and read it back."""
    from railyard import schemas
    from railyard.sinks.writes import replace_table

    path = f"{_gold_root(spark, out_root, 'dim_trips')}/dim_trips"
    replace_table(dim_trips(spark, root, day), path)
    return spark.read.schema(schemas.DIM_TRIPS).parquet(path)


def route_delay_by_weekday(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Last-stop mean delay per route and weekday over days ``first`` to ``last``."""
    return analytics.route_delay_by_weekday(all_facts(spark, root, first, last))


ROUTE_DELAY_BY_WEEKDAY_SQL = FACTS_OF_ALL_DAYS + """
SELECT route_id, CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(DISTINCT date) AS days,
       count(*) AS last_stop_rows, avg(trip_delay) AS mean_delay
FROM last_stops GROUP BY ALL"""


def stop_delay_percentiles(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Median and 90th percentile of arrival delay per stop over the latest snapshot of each day."""
    updates = restrict_days(_tables(spark, root).stop_updates, first, last)
    return analytics.stop_delay_percentiles(latest_snapshots(updates))
