"""Gold tables: the route and trip dimensions and the stop-level delay fact.

The fact has one row per stop update of a day's latest snapshot whose trip the timetable in
effect lists, with the trip's route. Updates of unknown trips drop out; a trip listed twice
in the timetable doubles its updates, as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.columns import as_date, split_terminals
from railyard.sources.tables import (
    Day,
    in_effect,
    latest_snapshot_of_day,
    latest_snapshots_with_load,
    restrict_days,
    used_loads,
)

FACT_COLUMNS = ("trip_id", "route_id", "arrival_time", "trip_delay", "recuperation_date", "date")


def build_dim_routes(routes: DataFrame) -> DataFrame:
    """Route names with their first and second terminal stations; no deduplication."""
    return routes.select("route_id", "route_short_name", "route_long_name", *split_terminals("route_long_name"))


def dim_routes(routes: DataFrame, day: Day) -> DataFrame:
    """The route dimension of ``day``, from the routes load in effect on it."""
    return build_dim_routes(in_effect(routes, day))


def dim_trips(trips: DataFrame, day: Day) -> DataFrame:
    """The trip dimension of ``day``: every trip row of the load in effect, repeats kept."""
    return in_effect(trips, day).select("trip_id", "route_id", "direction_id")


def join_updates_trips(updates: DataFrame, trips: DataFrame, day: Day) -> DataFrame:
    """Each update of the day's latest snapshot with its trip's route and direction."""
    latest = latest_snapshot_of_day(updates, day)
    return latest.join(dim_trips(trips, day), "trip_id").select(
        *latest.columns, "route_id", "direction_id"
    )


def shape_fact(joined: DataFrame, day=None) -> DataFrame:
    """Fact columns from updates joined to trips; ``date`` is ``day`` or the row's own date."""
    return joined.select(
        "trip_id",
        "route_id",
        "arrival_time",
        F.col("arrival_delay").alias("trip_delay"),
        "recuperation_date",
        (as_date(day) if day is not None else F.col("date")).alias("date"),
    )


def fact_train_trips(updates: DataFrame, trips: DataFrame, day: Day) -> DataFrame:
    """The fact of one day."""
    latest = latest_snapshot_of_day(updates, day)
    trips_of_day = in_effect(trips, day).select("trip_id", "route_id")
    return shape_fact(latest.join(trips_of_day, "trip_id"), day)


def facts_for_days(updates: DataFrame, trips: DataFrame, first: Day | None = None,
                   last: Day | None = None) -> DataFrame:
    """The union of the daily facts of every day from ``first`` to ``last`` (open ends: all).

    Each day keeps only its latest snapshot and joins only the trips of its own timetable
    load, so the result equals the daily builds run one by one. The join is on
    ``(feed_date, trip_id)``: an equi-join that never pairs a day with another load.
    """
    dated, days = latest_snapshots_with_load(restrict_days(updates, first, last), trips)
    trips_used = used_loads(trips, days).select("feed_date", "trip_id", "route_id")
    return shape_fact(dated.join(trips_used, ["feed_date", "trip_id"]))


def join_fact_routes(fact: DataFrame, routes_dimension: DataFrame) -> DataFrame:
    """Each fact row with its route's long name (inner join on ``route_id``)."""
    joined = fact.join(routes_dimension.select("route_id", "route_long_name"), "route_id")
    return joined.select("trip_id", "route_id", "route_long_name", "arrival_time", "trip_delay", "date")
