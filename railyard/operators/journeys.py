"""What runs on a service day: direct rides between stations, train-kilometres and the departure board.

Where a trip's calls are needed together they are gathered per trip, a group bounded by the
stops of its line. Stops, routes and stations are joined after they are reduced to one row
per id, so adaptive execution can broadcast that side when it is small and split a hub's or a
busy route's rows when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.columns import clock_seconds, local_to_utc, utc_to_local
from railyard.operators.network import trip_calls
from railyard.operators.schedule import day_load, scheduled_trips_by_day, service_day_loads
from railyard.sources.tables import load_for_days, used_loads

EARTH_RADIUS_KM = 6371.0

# A reported departure belongs to a scheduled one that is less than this far from it.
MATCH_SECONDS = 12 * 3600


def direct_connections(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame, stops: DataFrame, day) -> DataFrame:
    """Pairs of stations that a train links without a change on ``day``, with its trains and times.

    A stop counts as its parent station. Times are seconds after the service day's midnight.
    Calls without a stop, a sequence number or a time are left out.
    """
    day_loads = day_load(day, stop_times)
    running = scheduled_trips_by_day(day_loads, trips, calendar_dates).select("trip_id").distinct()
    parents = used_loads(stops, day_loads).groupBy("stop_id").agg(F.min("parent_station").alias("parent"))
    calls = trip_calls(used_loads(stop_times, day_loads)).join(running, "trip_id", "left_semi").join(parents, "stop_id", "left")
    call = F.struct("stop_sequence", F.coalesce("parent", "stop_id").alias("station_id"), "arrival", "departure")
    boardings = calls.groupBy("trip_id").agg(F.collect_set(call).alias("calls")).select(
        "trip_id", "calls", F.explode("calls").alias("board")
    )
    later = F.filter(
        "calls",
        lambda c: (c["stop_sequence"] > F.col("board.stop_sequence")) & (c["station_id"] != F.col("board.station_id")),
    )
    rides = boardings.select("trip_id", "board", F.explode(later).alias("alight")).select(
        "trip_id",
        F.col("board.station_id").alias("from_station_id"),
        F.col("alight.station_id").alias("to_station_id"),
        F.col("board.departure").alias("departure"),
        (F.col("alight.arrival") - F.col("board.departure")).alias("seconds"),
    )
    # A trip's rides are still together here, so merging them first costs no shuffle and
    # leaves one row per train to count.
    per_train = rides.groupBy("trip_id", "from_station_id", "to_station_id").agg(
        F.min("seconds").alias("seconds"), F.min("departure").alias("first"), F.max("departure").alias("last")
    )
    return per_train.groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("trains"),
        F.min("seconds").alias("fastest_seconds"),
        F.min("first").alias("first_departure"),
        F.max("last").alias("last_departure"),
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two points given as structs of ``lat`` and ``lon`` in radians."""
    half_chord = F.pow(F.sin((b["lat"] - a["lat"]) / 2), 2) + F.cos(a["lat"]) * F.cos(b["lat"]) * F.pow(
        F.sin((b["lon"] - a["lon"]) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half_chord), F.lit(1.0)))


def trip_lengths(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Kilometres of each trip of each load, in straight lines between its located calls.

    Calls without a sequence number, or at a stop without coordinates, are skipped. A trip
    without any other call has no row.
    """
    located = stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).groupBy("feed_date", "stop_id").agg(
        F.min(F.struct("stop_lat", "stop_lon")).alias("place")
    )
    call = F.struct(
        "stop_sequence", "stop_id", F.radians("place.stop_lat").alias("lat"), F.radians("place.stop_lon").alias("lon")
    )
    tracks = (
        stop_times.where(F.col("stop_sequence").isNotNull())
        .join(located, ["feed_date", "stop_id"])
        .groupBy("feed_date", "trip_id")
        .agg(F.sort_array(F.collect_set(call)).alias("calls"))
    )
    legs = F.size("calls") - 1
    distances = F.zip_with(F.slice("calls", 1, legs), F.slice("calls", 2, legs), great_circle_km)
    return tracks.select("feed_date", "trip_id", F.aggregate(distances, F.lit(0.0), lambda km, leg: km + leg).alias("km"))


def train_kilometres(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, calendar_dates: DataFrame,
                     stops: DataFrame) -> DataFrame:
    """Trips and train-kilometres scheduled per operator on every service day of the timetable span.

    Each trip is measured once per load and then counted on every day that it runs. Trips
    whose route has no operator form a group of their own.
    """
    day_loads = service_day_loads(trips, calendar_dates)
    operators = used_loads(routes, day_loads).groupBy("feed_date", "route_id").agg(F.min("agency_id").alias("agency_id"))
    runs = scheduled_trips_by_day(day_loads, trips, calendar_dates).join(operators, ["feed_date", "route_id"], "left")
    lengths = trip_lengths(used_loads(stop_times, day_loads), used_loads(stops, day_loads))
    once = runs.join(lengths, ["feed_date", "trip_id"], "left").groupBy("feed_date", "trip_id", "service_date", "agency_id").agg(
        F.max(F.coalesce("km", F.lit(0.0))).alias("km")
    )
    return once.groupBy("service_date", "agency_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("km").alias("train_km"))


def departure_board(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame, updates: DataFrame,
                    at: Column, minutes: int) -> DataFrame:
    """Departures expected at every stop within ``minutes`` of ``at`` (UTC), with their reported delay.

    Trips of the service day before and after the local day of ``at`` count too: they may
    leave past midnight, or be early. A trip's last stop is no departure. The delay comes from
    the newest snapshot not after ``at``; a call takes the report nearest to its scheduled
    time, and none that is half a day away, since the same trip runs every day.
    """
    today = F.to_date(utc_to_local(at))
    days = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(today, 1), F.date_add(today, 1))).alias("service_date")
    )
    # No later timetable than today's is known yet, not even for tomorrow.
    known = days.withColumn("known_on", F.least("service_date", today))
    day_loads = load_for_days(known, trips.select("feed_date"), "known_on").drop("known_on")
    running = scheduled_trips_by_day(day_loads, trips, calendar_dates, ("route_id", "trip_headsign"))

    trip = Window.partitionBy("feed_date", "trip_id")
    calls = used_loads(stop_times, day_loads).select(
        "feed_date", "trip_id", "stop_id", clock_seconds("departure_time").alias("seconds")
    )
    departures = calls.withColumn("end", F.max("seconds").over(trip)).where(
        F.col("stop_id").isNotNull() & (F.col("seconds") < F.col("end"))
    )
    midnight = local_to_utc(F.col("service_date").cast("timestamp_ntz"))
    scheduled = departures.join(running, ["feed_date", "trip_id"]).select(
        "stop_id", "trip_id", "route_id", "trip_headsign",
        F.timestamp_add("SECOND", F.col("seconds"), midnight).alias("scheduled_departure"),
    )

    newest = updates.where(F.col("recuperation_date") <= at).select(F.max("recuperation_date")).scalar()
    reports = updates.where((F.col("recuperation_date") == newest) & F.col("departure_time").isNotNull()).select(
        F.col("trip_id").alias("reported_trip"), F.col("stop_id").alias("reported_stop"), F.col("departure_delay").alias("reported"),
        F.timestamp_add("SECOND", -F.col("departure_delay"), F.col("departure_time")).alias("planned"),
    )
    apart = F.abs(F.timestamp_diff("SECOND", F.col("planned"), F.col("scheduled_departure")))
    same_call = (F.col("trip_id") == F.col("reported_trip")) & (F.col("stop_id") == F.col("reported_stop"))
    board = (
        scheduled.join(reports, same_call & (apart < MATCH_SECONDS), "left")
        .groupBy("stop_id", "trip_id", "route_id", "trip_headsign", "scheduled_departure")
        .agg(F.min_by("reported", F.struct(apart, -F.col("reported"))).alias("delay"))
    )
    expected = F.timestamp_add("SECOND", F.coalesce("delay", F.lit(0)), F.col("scheduled_departure"))
    return board.select(
        "stop_id", "trip_id", "route_id", "trip_headsign", "scheduled_departure", expected.alias("expected_departure"), "delay"
    ).where((F.col("expected_departure") >= at) & (F.col("expected_departure") < F.timestamp_add("MINUTE", F.lit(minutes), at)))
