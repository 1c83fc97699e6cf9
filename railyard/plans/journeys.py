"""Reports on what runs on a service day over the stored tables, each with SQL that states the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import journeys
from railyard.plans.defaults import resolve_day
from railyard.plans.schedule import RUNNING_SERVICES, seconds_sql
from railyard.sources.tables import TableSet


def direct_connections(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Pairs of stations linked by a train without a change on a service day (default: the latest load's)."""
    t = TableSet(spark, root)
    day = resolve_day(day, t.stop_times, "feed_date")
    return journeys.direct_connections(t.stop_times, t.trips, t.calendar_dates, t.stops, day)


DIRECT_CONNECTIONS_SQL = "WITH" + RUNNING_SERVICES + """,
l AS (SELECT max(feed_date) AS day FROM stop_times),
stations AS (SELECT stop_id, min(parent_station) AS parent FROM stops, l WHERE feed_date = day GROUP BY stop_id),
calls AS (
  SELECT trip_id, coalesce(parent, st.stop_id) AS station, stop_sequence AS n,
    """ + seconds_sql("arrival_time") + " AS arrival, " + seconds_sql("departure_time") + """ AS departure
  FROM l JOIN stop_times st ON st.feed_date = day LEFT JOIN stations s ON s.stop_id = st.stop_id
  WHERE st.stop_id IS NOT NULL AND trip_id IN (
    SELECT trip_id FROM trips t JOIN running r USING (feed_date, service_id) WHERE t.feed_date = day AND service_date = day)
)
SELECT a.station AS from_station_id, b.station AS to_station_id, count(DISTINCT trip_id) AS trains,
       min(b.arrival - a.departure) AS fastest_seconds, min(a.departure) AS first_departure, max(a.departure) AS last_departure
FROM calls a JOIN calls b USING (trip_id)
WHERE b.n > a.n AND a.station <> b.station AND a.arrival IS NOT NULL AND a.departure IS NOT NULL
  AND b.arrival IS NOT NULL AND b.departure IS NOT NULL
GROUP BY ALL"""


def train_kilometres(spark: SparkSession, root: str) -> DataFrame:
    """Trips and train-kilometres scheduled per operator on every service day of the timetable span."""
    t = TableSet(spark, root)
    return journeys.train_kilometres(t.stop_times, t.trips, t.routes, t.calendar_dates, t.stops)


TRAIN_KILOMETRES_SQL = "WITH" + RUNNING_SERVICES + """,
day_loads AS (
  SELECT service_date, max(feed_date) AS feed_date
  FROM (SELECT DISTINCT service_date FROM running) d JOIN (SELECT DISTINCT feed_date FROM trips) l ON feed_date <= service_date
  GROUP BY service_date
),
runs AS (
  SELECT DISTINCT service_date, feed_date, trip_id,
    (SELECT min(agency_id) FROM routes r WHERE r.feed_date = t.feed_date AND r.route_id = t.route_id) AS agency_id
  FROM day_loads JOIN running USING (feed_date, service_date) JOIN trips t USING (feed_date, service_id)
),
places AS (
  SELECT feed_date, stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon FROM stops
  WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_date, stop_id ORDER BY stop_lat, stop_lon) = 1
),
legs AS (
  SELECT feed_date, trip_id, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM (SELECT DISTINCT feed_date, trip_id, stop_sequence, stop_id FROM stop_times WHERE stop_sequence IS NOT NULL)
  JOIN places USING (feed_date, stop_id)
  WINDOW w AS (PARTITION BY feed_date, trip_id ORDER BY stop_sequence, stop_id)
),
lengths AS (
  SELECT feed_date, trip_id, sum(2 * 6371 * asin(least(1, sqrt(
    pow(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2))))) AS km
  FROM legs WHERE lat0 IS NOT NULL GROUP BY feed_date, trip_id
)
SELECT service_date, agency_id, count(*) AS trips, sum(coalesce(km, 0)) AS train_km
FROM runs LEFT JOIN lengths USING (feed_date, trip_id) GROUP BY service_date, agency_id"""


def departure_board(spark: SparkSession, root: str, at=None, minutes: int = 60) -> DataFrame:
    """Departures expected at every stop in the ``minutes`` from ``at`` (UTC; default: the newest snapshot's time)."""
    t = TableSet(spark, root)
    updates = t.stop_updates
    at = updates.select(F.max("recuperation_date")).scalar() if at is None else F.lit(str(at)).cast("timestamp_ntz")
    return journeys.departure_board(t.stop_times, t.trips, t.calendar_dates, updates, at, minutes)


DEPARTURE_BOARD_SQL = "WITH" + RUNNING_SERVICES + """,
moment AS (
  SELECT max(recuperation_date) AS now, timezone('Europe/Paris', timezone('UTC', max(recuperation_date)))::DATE AS today FROM stop_updates
),
days AS (SELECT today, (today + n)::DATE AS service_date FROM moment, (VALUES (-1), (0), (1)) v(n)),
day_loads AS (
  SELECT service_date, max(feed_date) AS feed_date
  FROM days JOIN (SELECT DISTINCT feed_date FROM trips) l ON feed_date <= least(service_date, today) GROUP BY service_date
),
calls AS (
  SELECT feed_date, trip_id, stop_id, """ + seconds_sql("departure_time") + """ AS seconds
  FROM stop_times WHERE feed_date IN (SELECT feed_date FROM day_loads)
),
scheduled AS (
  SELECT DISTINCT c.stop_id, trip_id, route_id, trip_headsign,
    timezone('UTC', timezone('Europe/Paris', service_date::TIMESTAMP)) + to_seconds(seconds) AS scheduled_departure
  FROM day_loads JOIN running USING (feed_date, service_date) JOIN trips USING (feed_date, service_id)
  JOIN (SELECT *, max(seconds) OVER (PARTITION BY feed_date, trip_id) AS final FROM calls) c USING (feed_date, trip_id)
  WHERE c.stop_id IS NOT NULL AND seconds < final
),
board AS (
  SELECT *, (
    SELECT departure_delay FROM stop_updates u, moment WHERE u.recuperation_date = now AND departure_time IS NOT NULL
      AND u.trip_id = s.trip_id AND u.stop_id = s.stop_id
      AND abs(epoch(departure_time) - departure_delay - epoch(scheduled_departure)) < 43200
    ORDER BY abs(epoch(departure_time) - departure_delay - epoch(scheduled_departure)), departure_delay DESC LIMIT 1) AS delay
  FROM scheduled s
)
SELECT stop_id, trip_id, route_id, trip_headsign, scheduled_departure,
       scheduled_departure + to_seconds(coalesce(delay, 0)) AS expected_departure, delay
FROM board, moment
WHERE scheduled_departure + to_seconds(coalesce(delay, 0)) >= now
  AND scheduled_departure + to_seconds(coalesce(delay, 0)) < now + INTERVAL 60 MINUTE"""
