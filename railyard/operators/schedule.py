"""Reports over the scheduled timetable: which services run, trips per day, headways,
run times, segment loads, realtime coverage and deviation, and changes between loads.

A service runs on day S in load L when L's calendar_dates lists S for it with
exception_type 1 and not with 2. Clock times are ``H:MM:SS`` seconds after the service day's
midnight and may pass 24 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.columns import as_date, clock_seconds, local_to_utc, yyyymmdd_to_date
from railyard.sources.tables import latest_snapshots, load_for_days, used_loads, with_load_day


def running_services(calendar_dates: DataFrame) -> DataFrame:
    """``(feed_date, service_date, service_id)`` of every service running on a day."""
    return (
        calendar_dates.groupBy("feed_date", "service_id", "service_date")
        .agg(
            F.bool_or(F.col("exception_type") == 1).alias("_added"),
            F.bool_or(F.col("exception_type") == 2).alias("_removed"),
        )
        .where(F.col("_added") & ~F.coalesce(F.col("_removed"), F.lit(False)))
        .select("feed_date", yyyymmdd_to_date("service_date").alias("service_date"), "service_id")
    )


def scheduled_trips_by_day(day_loads: DataFrame, trips: DataFrame, calendar_dates: DataFrame,
                           attributes: tuple[str, ...] = ("route_id",)) -> DataFrame:
    """Trips of the load in effect on each day whose service runs that day.

    ``day_loads`` maps ``service_date`` to ``feed_date`` (one row per day, broadcast).
    Returns ``(service_date, feed_date, trip_id)`` and ``attributes``, one row per trip row.
    """
    running = running_services(used_loads(calendar_dates, day_loads)).join(
        F.broadcast(day_loads), ["feed_date", "service_date"]
    )
    # A service may carry a large share of the trips. The running services are an aggregate
    # of a few rows per service and day: adaptive execution measures that side after its
    # shuffle and broadcasts it when small, and splits a hot service's partition when not.
    trips_used = used_loads(trips, day_loads).select("feed_date", "service_id", "trip_id", *attributes)
    return trips_used.join(running, ["feed_date", "service_id"]).select(
        "service_date", "feed_date", "trip_id", *attributes
    )


def service_day_loads(trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every service day of the timetable span with the load in effect on it."""
    first = trips.select(F.min("feed_date")).scalar()
    last = calendar_dates.select(F.max(yyyymmdd_to_date("service_date"))).scalar()
    days = trips.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("service_date")
    )
    return load_for_days(days, trips.select("feed_date"), "service_date")


def trips_per_route_day(trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Distinct scheduled trips per route on every service day of the timetable span."""
    return (
        scheduled_trips_by_day(service_day_loads(trips, calendar_dates), trips, calendar_dates)
        .groupBy("service_date", "route_id")
        .agg(F.countDistinct("trip_id").alias("trips"))
    )


def day_load(day, table: DataFrame) -> DataFrame:
    """One-row map from ``day`` to the load of ``table`` in effect on it."""
    day = as_date(day)
    latest = table.where(F.col("feed_date") <= day).select(F.max("feed_date")).scalar()
    return table.sparkSession.range(1).select(day.alias("service_date"), latest.alias("feed_date")).where(
        F.col("feed_date").isNotNull()
    )


def stop_headways(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame, day) -> DataFrame:
    """Departures, distinct departure times and the longest gap at each stop on one day.

    The gap window runs over a stop's distinct departure seconds, which are bounded by the
    seconds of a service day, not by the number of trips calling there.
    """
    day_loads = day_load(day, stop_times)
    running = scheduled_trips_by_day(day_loads, trips, calendar_dates).select("feed_date", "trip_id").distinct()
    calls = (
        used_loads(stop_times, day_loads)
        .where(F.col("departure_time").isNotNull())
        .join(running, ["feed_date", "trip_id"], "left_semi")
        .select("stop_id", clock_seconds("departure_time").alias("seconds"))
    )
    times = calls.groupBy("stop_id", "seconds").agg(F.count(F.lit(1)).alias("_calls"))
    w = Window.partitionBy("stop_id").orderBy("seconds")  # nulls come first and give no gap
    return (
        times.withColumn("_gap", F.col("seconds") - F.lag("seconds").over(w))
        .groupBy("stop_id")
        .agg(
            F.sum("_calls").alias("departures"),
            F.count("seconds").alias("distinct_times"),
            F.max("_gap").cast("bigint").alias("max_gap_seconds"),
        )
    )


def scheduled_trip_duration(stop_times: DataFrame) -> DataFrame:
    """Calls, first departure, last arrival and run time of each trip in each load."""
    return (
        stop_times.groupBy("feed_date", "trip_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.min(clock_seconds("departure_time")).alias("first_departure"),
            F.max(clock_seconds("arrival_time")).alias("last_arrival"),
        )
        .withColumn("duration_seconds", F.col("last_arrival") - F.col("first_departure"))
    )


def busiest_segments(stop_times_of_load: DataFrame) -> DataFrame:
    """Distinct trips over each pair of consecutive stops, calls ordered by sequence."""
    calls = stop_times_of_load.where(F.col("stop_sequence").isNotNull())
    w = Window.partitionBy("trip_id").orderBy("stop_sequence", "stop_id")
    pairs = calls.select(
        "trip_id", F.col("stop_id").alias("from_stop_id"), F.lead("stop_id").over(w).alias("to_stop_id"),
        F.lead("stop_sequence").over(w).alias("_next"),
    ).where(F.col("_next").isNotNull())
    return pairs.groupBy("from_stop_id", "to_stop_id").agg(F.countDistinct("trip_id").alias("trips"))


def realtime_coverage(updates: DataFrame, trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Share of each day's scheduled trips that its latest snapshot mentions."""
    latest = latest_snapshots(updates)
    days = latest.select(F.col("date").alias("service_date")).distinct()
    day_loads = load_for_days(days, trips.select("feed_date"), "service_date")
    scheduled = scheduled_trips_by_day(day_loads, trips, calendar_dates).select("service_date", "trip_id").distinct()
    seen = latest.select(F.col("date").alias("service_date"), "trip_id").distinct().withColumn("_seen", F.lit(1))
    per_day = (
        scheduled.join(seen, ["service_date", "trip_id"], "left")
        .groupBy("service_date")
        .agg(F.count(F.lit(1)).alias("scheduled_trips"), F.count("_seen").alias("covered_trips"))
    )
    return days.join(per_day, "service_date", "left").select(
        F.col("service_date").alias("date"),
        F.coalesce("scheduled_trips", F.lit(0)).cast("bigint").alias("scheduled_trips"),
        F.coalesce("covered_trips", F.lit(0)).cast("bigint").alias("covered_trips"),
        (F.col("covered_trips") / F.col("scheduled_trips")).cast("double").alias("coverage"),
    )


def schedule_deviation(latest_of_day: DataFrame, stop_times_in_effect: DataFrame, day) -> DataFrame:
    """Realtime arrivals against the scheduled arrival of the same trip and stop.

    The scheduled instant is local midnight of the service day plus the clock seconds, as
    UTC wall clock; the service day is the day or the day before, whichever is nearer.
    """
    day = as_date(day)
    updates = latest_of_day.where(F.col("arrival_time").isNotNull())
    schedule = stop_times_in_effect.select(
        "trip_id", "stop_id", clock_seconds("arrival_time").alias("_seconds")
    ).where(F.col("_seconds").isNotNull())
    joined = updates.join(schedule, ["trip_id", "stop_id"])

    def at(service_day):
        midnight = local_to_utc(service_day.cast("timestamp_ntz"))
        return F.timestamp_add("SECOND", F.col("_seconds"), midnight)

    def distance(scheduled_at):
        return F.abs(F.timestamp_diff("SECOND", scheduled_at, F.col("arrival_time")))

    on_day, day_before = at(day), at(F.date_sub(day, 1))
    scheduled = F.when(distance(day_before) < distance(on_day), day_before).otherwise(on_day)
    return joined.select(
        "trip_id", "stop_id", scheduled.alias("scheduled_arrival"), "arrival_time", "arrival_delay"
    ).withColumn("observed_delay", F.timestamp_diff("SECOND", F.col("scheduled_arrival"), F.col("arrival_time")))


TRIP_ATTRIBUTES = ("route_id", "service_id", "trip_headsign", "direction_id", "block_id")


def neighbouring_loads(table: DataFrame) -> DataFrame:
    """Each load day with the one before (``_previous``) and after it (``_next``); one row per load."""
    w = Window.orderBy("feed_date")
    return table.select("feed_date").distinct().select(
        "feed_date", F.lag("feed_date").over(w).alias("_previous"), F.lead("feed_date").over(w).alias("_next")
    )


def timetable_changes(trips: DataFrame) -> DataFrame:
    """Trips added, removed or changed in each load compared with the load before.

    Each row counts for its own load and, as what was there before, for the next one. Rows are
    first merged per attribute tuple (NULL equals NULL) and then per trip, so no trip's rows
    are ever gathered into one list. A NULL trip_id is an id like any other.
    """
    sides = F.array(
        F.struct(F.when(F.col("_previous").isNotNull(), F.col("feed_date")).alias("load"), F.lit(True).alias("now")),
        F.struct(F.col("_next").alias("load"), F.lit(False).alias("now")),
    )
    seen = trips.join(F.broadcast(neighbouring_loads(trips)), "feed_date").select("trip_id", *TRIP_ATTRIBUTES, F.inline(sides)).where("load IS NOT NULL")
    tuples = seen.groupBy("load", "trip_id", *TRIP_ATTRIBUTES).agg(
        F.bool_or("now").alias("_now"), F.bool_or(~F.col("now")).alias("_before")
    )
    change = (
        F.when(~F.bool_or("_before"), "added")
        .when(~F.bool_or("_now"), "removed")
        .when(F.bool_or(F.col("_now") != F.col("_before")), "changed")
    )
    per_trip = tuples.groupBy(F.col("load").alias("feed_date"), "trip_id").agg(change.alias("change"))
    return per_trip.where(F.col("change").isNotNull())


ROUTE_ATTRIBUTES = ("agency_id", "route_short_name", "route_long_name", "route_type", "route_color")


def _load_index(loads: DataFrame) -> DataFrame:
    w = Window.orderBy("feed_date")
    return loads.select("feed_date").distinct().select(
        "feed_date", F.row_number().over(w).alias("load_no"), F.lead("feed_date").over(w).alias("next_feed_date")
    )


def dim_routes_history(routes: DataFrame) -> DataFrame:
    """Route versions with validity periods over consecutive loads (gaps and islands).

    Each (route, attribute tuple) has at most one row per load, so each window partition
    is bounded by the number of loads.
    """
    index = F.broadcast(_load_index(routes))
    versions = routes.select("route_id", *ROUTE_ATTRIBUTES, "feed_date").distinct().join(index, "feed_date")
    key = ["route_id", *ROUTE_ATTRIBUTES]
    w = Window.partitionBy(*key).orderBy("load_no")
    islands = versions.withColumn("_island", F.col("load_no") - F.row_number().over(w))
    runs = islands.groupBy(*key, "_island").agg(F.min("feed_date").alias("valid_from"), F.max("load_no").alias("_last"))
    ends = index.select(F.col("load_no").alias("_last"), F.col("next_feed_date").alias("valid_to"))
    return runs.join(ends, "_last").select(*key, "valid_from", "valid_to")


def merge_route_history(history: DataFrame, load: DataFrame, load_day) -> DataFrame:
    """Merge one new routes load into a stored history (slowly changing dimension).

    Open rows whose tuple is still present stay open; open rows whose tuple is gone close
    at ``load_day``; tuples without an open row open a new row. Closed rows are unchanged.
    """
    key = ["route_id", *ROUTE_ATTRIBUTES]
    day = as_date(load_day)
    present = load.select(*key).distinct()

    def same(left, right):
        return [left[c].eqNullSafe(right[c]) for c in key]

    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    still = open_rows.join(present, same(open_rows, present), "left_semi")
    gone = open_rows.join(present, same(open_rows, present), "left_anti").withColumn("valid_to", day)
    new = present.join(open_rows, same(present, open_rows), "left_anti").select(
        *key, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return closed_rows.unionByName(still).unionByName(gone).unionByName(new)


def stop_dwell_overrun(latest_of_day: DataFrame, stop_times_in_effect: DataFrame) -> DataFrame:
    """Observed dwell (departure minus arrival) against the scheduled dwell, per stop.

    Only updates with both times and schedule rows with both clock times count; a trip that
    calls twice at a stop pairs each update with each call.
    """
    observed = latest_of_day.where(F.col("arrival_time").isNotNull() & F.col("departure_time").isNotNull()).select(
        "trip_id", "stop_id", F.timestamp_diff("SECOND", F.col("arrival_time"), F.col("departure_time")).alias("_observed")
    )
    scheduled = stop_times_in_effect.select(
        "trip_id", "stop_id", (clock_seconds("departure_time") - clock_seconds("arrival_time")).alias("_scheduled")
    ).where(F.col("_scheduled").isNotNull())
    return (
        observed.join(scheduled, ["trip_id", "stop_id"])
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg("_observed").cast("double").alias("mean_observed_dwell"),
            F.avg("_scheduled").cast("double").alias("mean_scheduled_dwell"),
            F.avg(F.col("_observed") - F.col("_scheduled")).cast("double").alias("mean_overrun"),
        )
    )


def block_trip_sequence(stop_times_of_load: DataFrame, running_trips: DataFrame) -> DataFrame:
    """Running trips of each vehicle block with their scheduled first departure and last arrival."""
    bounds = stop_times_of_load.join(running_trips.select("trip_id").distinct(), "trip_id", "left_semi").groupBy(
        "trip_id"
    ).agg(
        F.min(clock_seconds("departure_time")).alias("first_departure"),
        F.max(clock_seconds("arrival_time")).alias("last_arrival"),
    )
    blocks = running_trips.where(F.col("block_id").isNotNull()).select("block_id", "trip_id").distinct()
    return blocks.join(bounds, "trip_id")


def delay_propagation_by_block(sequence: DataFrame, final_delays: DataFrame, first_delays: DataFrame) -> DataFrame:
    """Each trip's final delay against the first reported delay of the block's next trip.

    ``sequence``: ``(block_id, trip_id, first_departure, last_arrival)``; ``final_delays``:
    ``(trip_id, final_delay)``; ``first_delays``: ``(trip_id, first_delay)``. The scheduled
    turnaround is the next trip's first departure minus this trip's last arrival; the delay
    the turnaround cannot absorb is ``max(final_delay - turnaround, 0)``. A block window holds
    one vehicle's trips of one day.
    """
    w = Window.partitionBy("block_id").orderBy(F.asc_nulls_last("first_departure"), "trip_id")
    pairs = sequence.select(
        "block_id",
        "trip_id",
        F.lead("trip_id").over(w).alias("next_trip_id"),
        (F.lead("first_departure").over(w) - F.col("last_arrival")).alias("turnaround_seconds"),
    ).where(F.col("next_trip_id").isNotNull())
    nxt = first_delays.select(F.col("trip_id").alias("next_trip_id"), F.col("first_delay").alias("next_first_delay"))
    return pairs.join(final_delays, "trip_id").join(nxt, "next_trip_id").select(
        "block_id",
        "trip_id",
        "next_trip_id",
        "turnaround_seconds",
        "final_delay",
        "next_first_delay",
        F.greatest(F.col("final_delay") - F.col("turnaround_seconds"), F.lit(0.0)).cast("double").alias("unabsorbed_delay"),
    )


def late_trip_share_by_hour(last_stops: DataFrame, stop_times: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Share of trips ending late, per route and scheduled hour of departure.

    ``last_stops`` are the fact rows at each trip's last reported arrival; a trip is late if
    any of them has a delay above the threshold. The hour is that of its first departure in
    the timetable in effect, with hours from 24 on wrapped; it is NULL for trips without one.
    """
    late = F.coalesce(F.col("trip_delay") > threshold_seconds, F.lit(False))
    ended = last_stops.groupBy("date", "trip_id", "route_id").agg(F.max(late).alias("_late"))
    ended = with_load_day(ended, stop_times, keep_unloaded=True)
    departures = stop_times.groupBy("feed_date", "trip_id").agg(F.min(clock_seconds("departure_time")).alias("_start"))
    hour = (F.floor(F.col("_start") / 3600) % 24).cast("int").alias("departure_hour")
    return (
        ended.join(departures, ["feed_date", "trip_id"], "left")
        .groupBy("route_id", hour)
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if("_late").alias("late_trips"))
        .withColumn("late_share", F.col("late_trips") / F.col("trips"))
    )


def route_stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct lists of stops per route and the number of trips that call at them.

    Both tables hold one timetable load. A trip's pattern is NULL when its order is unknown:
    a call has no sequence number, or two different calls share one.
    """
    calls = stop_times.groupBy("trip_id").agg(F.sort_array(F.collect_set(F.struct("stop_sequence", "stop_id"))).alias("calls"))
    numbers = F.col("calls.stop_sequence")
    known = ~F.exists(numbers, lambda n: n.isNull()) & (F.size(F.array_distinct(numbers)) == F.size(numbers))
    patterns = calls.select("trip_id", F.when(known, F.col("calls.stop_id")).alias("stops"))
    # Each trip counts once per route, so no distinct count is needed after the join.
    return trips.select("trip_id", "route_id").distinct().join(patterns, "trip_id").groupBy("route_id", "stops").agg(
        F.count(F.lit(1)).alias("trips")
    )
