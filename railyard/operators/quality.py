"""Data checks and monitoring reports over dimensions, updates and timetables.

A check returns its failing rows or counts as a DataFrame; an empty result (or zero
counts) means it passes. Nothing is collected except the counts a run needs to decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.sources.tables import latest_snapshots_with_load, used_loads

UPDATE_COLUMNS = (
    "trip_id",
    "stop_id",
    "departure_time",
    "departure_delay",
    "arrival_time",
    "arrival_delay",
    "recuperation_date",
    "date",
)

# Absolute delay, in seconds, above which an update is reported as suspicious.
BIG_DELAY_SECONDS = 3600


def check_unique(df: DataFrame, column: str = "route_id") -> DataFrame:
    """Values of ``column`` occurring in more than one row; NULLs are ignored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


NOT_NULL_COLUMNS = ("route_id", "terminal_station_1", "terminal_station_2")


def check_not_null(df: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per column with the number of rows where it is NULL (one pass over ``df``)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def check_report(dim_routes: DataFrame) -> DataFrame:
    """The four route-dimension checks as one report: check name, failing rows, pass flag."""
    nulls = check_not_null(dim_routes).select(
        F.concat(F.lit("not_null:"), F.col("column_name")).alias("check_name"),
        F.col("null_rows").alias("failing_rows"),
    )
    repeated = check_unique(dim_routes).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("failing_rows"))
    unique = repeated.select(F.lit("unique:route_id").alias("check_name"), "failing_rows")
    return unique.unionByName(nulls).withColumn("passed", F.col("failing_rows") == 0)


def update_sanity_report(updates: DataFrame) -> DataFrame:
    """Suspicious stop updates per day, counted in one partial aggregate."""
    both = F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
    big = (F.abs("arrival_delay") > BIG_DELAY_SECONDS) | (F.abs("departure_delay") > BIG_DELAY_SECONDS)
    return updates.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("arrival_time").isNull()).alias("null_arrival"),
        F.count_if(F.col("departure_time").isNull()).alias("null_departure"),
        F.count_if(F.col("stop_id") == "").alias("empty_stop"),
        F.count_if(both & (F.col("departure_time") < F.col("arrival_time"))).alias("departs_before_arrival"),
        F.count_if(big).alias("big_delay"),
    )


def snapshot_summary(updates: DataFrame) -> DataFrame:
    """Size, trips covered, missing arrivals and mean delay of every stored snapshot."""
    return updates.groupBy("date", "recuperation_date").agg(
        F.count(F.lit(1)).alias("updates"),
        F.countDistinct("trip_id").alias("trips"),
        F.count_if(F.col("arrival_time").isNull()).alias("null_arrivals"),
        F.avg("arrival_delay").cast("double").alias("mean_arrival_delay"),
    )


def dedupe_stop_updates(updates: DataFrame) -> DataFrame:
    """Distinct update rows with their number of copies (NULL equals NULL)."""
    return updates.groupBy(*UPDATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def orphan_updates(updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Per day, realtime trips of the latest snapshot that the timetable in effect lacks.

    On a day before the first load no timetable applies, so every trip of it is reported.
    """
    dated, days = latest_snapshots_with_load(updates, trips, keep_unloaded=True)
    known = used_loads(trips, days).select("feed_date", "trip_id")
    return (
        dated.join(known, ["feed_date", "trip_id"], "left_anti")
        .groupBy("date", "trip_id")
        .agg(F.count(F.lit(1)).alias("update_rows"))
    )


def unscheduled_stop_updates(updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Updates at stops that their trip's schedule in effect does not call at."""
    dated, days = latest_snapshots_with_load(updates, stop_times)
    calls = used_loads(stop_times, days).select("feed_date", "trip_id", "stop_id")
    scheduled_trips = calls.select("feed_date", "trip_id").distinct()
    return (
        dated.join(scheduled_trips, ["feed_date", "trip_id"], "left_semi")
        .join(calls.distinct(), ["feed_date", "trip_id", "stop_id"], "left_anti")
        .select("date", "trip_id", "stop_id")
    )


INTEGRITY_CHECKS = ("trip_route", "trip_service", "call_trip", "call_stop", "transfer_stop")


def timetable_integrity(routes: DataFrame, trips: DataFrame, stops: DataFrame, stop_times: DataFrame,
                        calendar_dates: DataFrame, transfers: DataFrame) -> DataFrame:
    """Broken references per load, resolved within the same ``feed_date``.

    Each check is an anti join of the referring table against the distinct keys of the
    referred one; a NULL reference never matches and so counts as broken.
    """
    def keys(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.select("feed_date", F.col(column).alias(alias)).distinct()

    def failing(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("feed_date").agg(F.count(F.lit(1)).alias("failing_rows")).withColumn("check_name", F.lit(name))

    stop_keys = stops.select("feed_date", "stop_id").distinct()
    from_ok = stop_keys.select("feed_date", F.col("stop_id").alias("from_stop_id"), F.lit(True).alias("_from"))
    to_ok = stop_keys.select("feed_date", F.col("stop_id").alias("to_stop_id"), F.lit(True).alias("_to"))
    broken_transfers = (
        transfers.join(from_ok, ["feed_date", "from_stop_id"], "left")
        .join(to_ok, ["feed_date", "to_stop_id"], "left")
        .where(F.col("_from").isNull() | F.col("_to").isNull())
    )
    found = (
        failing(trips.join(keys(routes, "route_id", "route_id"), ["feed_date", "route_id"], "left_anti"), "trip_route")
        .unionByName(failing(trips.join(keys(calendar_dates, "service_id", "service_id"), ["feed_date", "service_id"], "left_anti"), "trip_service"))
        .unionByName(failing(stop_times.join(keys(trips, "trip_id", "trip_id"), ["feed_date", "trip_id"], "left_anti"), "call_trip"))
        .unionByName(failing(stop_times.join(stop_keys, ["feed_date", "stop_id"], "left_anti"), "call_stop"))
        .unionByName(failing(broken_transfers, "transfer_stop"))
    )
    grid = trips.select("feed_date").distinct().select(
        "feed_date", F.explode(F.array(*[F.lit(c) for c in INTEGRITY_CHECKS])).alias("check_name")
    )
    return grid.join(found, ["feed_date", "check_name"], "left").select(
        "feed_date", "check_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows")
    )
