"""Forecast of a trip's delay at its last reported stop from its first reported stop.

The model is the median delay gained between the first and the last reported stop, over all
training trips, per route, and per route and hour of day. The finer medians weigh more the
more trips they rest on. Medians come from mergeable percentile sketches (partial
aggregation, so a route carrying a large share of the trips costs no more), the absolute
error is what they minimise, and the fitted model is a small table that is stored and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.columns import local_hour
from railyard.operators.analytics import PERCENTILE_ACCURACY

# Training trips for which a coarser median counts in a finer one.
PRIOR_TRIPS = 5

TRIP_KEY = ["date", "trip_id"]


def trip_outcomes(facts: DataFrame) -> DataFrame:
    """One row per (date, trip): how it stood at its first and at its last reported arrival.

    ``route_id``, ``first_hour`` (local) and ``first_delay`` come from the first arrival,
    ``final_delay`` from the last; delays are means where several rows share the arrival. A
    window holds one trip's stops of one day.
    """
    trip = Window.partitionBy(*TRIP_KEY)
    rows = facts.where(F.col("trip_id").isNotNull() & F.col("arrival_time").isNotNull()).select(
        *TRIP_KEY, "route_id", "trip_delay", "arrival_time",
        (F.col("arrival_time") == F.min("arrival_time").over(trip)).alias("_first"),
        (F.col("arrival_time") == F.max("arrival_time").over(trip)).alias("_last"),
    )
    return rows.groupBy(*TRIP_KEY).agg(
        F.min(F.when(F.col("_first"), F.col("route_id"))).alias("route_id"),
        local_hour(F.min("arrival_time")).alias("first_hour"),
        F.avg(F.when(F.col("_first"), F.col("trip_delay"))).alias("first_delay"),
        F.avg(F.when(F.col("_last"), F.col("trip_delay"))).alias("final_delay"),
    )


def fit(outcomes: DataFrame) -> DataFrame:
    """The model table: median gain and training trips of each ``scope``.

    A scope is ``all``, ``route`` or ``route_hour``; columns that it does not use are NULL.
    """
    gains = outcomes.withColumn("gain", F.col("final_delay") - F.col("first_delay")).where("gain IS NOT NULL")
    scope = F.when(F.grouping_id() == 0, "route_hour").when(F.grouping_id() == 1, "route").otherwise("all")
    return gains.rollup("route_id", "first_hour").agg(
        scope.alias("scope"),
        F.percentile_approx("gain", 0.5, PERCENTILE_ACCURACY).cast("double").alias("median_gain"),
        F.count(F.lit(1)).alias("trips"),
    )


def predict(outcomes: DataFrame, model: DataFrame, prior_trips: int = PRIOR_TRIPS) -> DataFrame:
    """``(date, trip_id, predicted_delay)`` of every trip, from its first reported arrival only.

    The gain added to the first delay moves from the median over all trips to the route's and
    on to that of the route's hour with the number of training trips behind each.
    """
    gain = F.coalesce(model.where("scope = 'all'").select(F.first("median_gain")).scalar(), F.lit(0.0))
    rows = outcomes
    for scope, keys in (("route", ["route_id"]), ("route_hour", ["route_id", "first_hour"])):
        known = model.where(F.col("scope") == scope).select(
            *keys, F.col("median_gain").alias(f"_{scope}_gain"), F.col("trips").alias(f"_{scope}_trips")
        )
        rows = rows.join(known, keys, "left")
        trips = F.coalesce(f"_{scope}_trips", F.lit(0))
        gain = (trips * F.coalesce(f"_{scope}_gain", F.lit(0.0)) + prior_trips * gain) / (trips + prior_trips)
    return rows.select(*TRIP_KEY, (F.col("first_delay") + gain).cast("double").alias("predicted_delay"))
