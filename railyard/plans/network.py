"""Network jobs over one timetable load of a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.columns import as_date
from railyard.operators import network, schedule
from railyard.plans.defaults import known_day
from railyard.sources.tables import TableSet

# Default start of an earliest-arrival search: 06:00 on the service day.
DEFAULT_START_SECOND = 6 * 3600


def station_transfer_groups(spark: SparkSession, root: str, load_day=None) -> DataFrame:
    """Interchange groups of the stops of one load (default: the latest)."""
    t = TableSet(spark, root)
    stops, transfers = t.stops, t.transfers
    day = as_date(known_day(load_day, stops, "feed_date"))
    return network.station_transfer_groups(
        stops.where(F.col("feed_date") == day), transfers.where(F.col("feed_date") == day)
    )


def busiest_origin(calls: DataFrame) -> str | None:
    """The stop with the most calls (smallest id on a tie), None without calls: a natural default origin."""
    row = calls.groupBy("stop_id").count().orderBy(F.desc("count"), "stop_id").first()
    return row.stop_id if row else None


def earliest_arrival_times(spark: SparkSession, root: str, service_day=None, origin: str | None = None,
                           start_second: int = DEFAULT_START_SECOND) -> DataFrame:
    """Earliest scheduled arrival at every stop reachable from ``origin`` on ``service_day``.

    Defaults: the latest load day, the stop with most calls, 06:00.
    """
    t = TableSet(spark, root)
    stop_times = t.stop_times
    day = known_day(service_day, stop_times, "feed_date")
    load = known_day(None, stop_times.where(F.col("feed_date") <= as_date(day)), "feed_date")
    day_loads = spark.createDataFrame([(day, load)], "service_date date, feed_date date")
    running = schedule.scheduled_trips_by_day(day_loads, t.trips, t.calendar_dates).select("trip_id").distinct()
    calls = network.trip_calls(
        stop_times.where(F.col("feed_date") == F.lit(str(load)).cast("date")).join(running, "trip_id", "left_semi")
    )
    walks = network.transfer_walks(t.transfers.where(F.col("feed_date") == F.lit(str(load)).cast("date")))
    origin = origin if origin is not None else busiest_origin(calls)
    return network.earliest_arrivals(calls, walks, origin, start_second)
