"""Delay metrics over the fact.

The central step is the last reported stop of a trip: the rows at its greatest non-NULL
arrival time, all ties and repeated rows kept. It is ``rank() == 1`` over the trip's rows
ordered by arrival time, descending. Spark plans that filter as a window group limit: each
map task first keeps only the rows at its own local maximum of each trip, so the fact is
read once and only those rows are shuffled, and a trip holding a large share of the rows is
cut down before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.columns import local_hour

# Percentile sketch accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Log2 of the number of buckets of the distinct-count sketch; about 1.6 % standard error.
DISTINCT_SKETCH_LG_K = 12


def last_stop_per_trip(fact: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Fact rows at each trip's greatest arrival time; rows with NULL trip or arrival drop.

    ``keys`` identify a trip: ``("trip_id",)`` within one day's fact, ``("date", "trip_id")``
    when the fact spans several days and each day's last stop is wanted.
    """
    keys = list(keys)
    rows = fact.where(F.col("trip_id").isNotNull() & F.col("arrival_time").isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.desc("arrival_time"))
    return rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def max_arrival_per_trip(fact: DataFrame) -> DataFrame:
    """Greatest non-NULL arrival of each trip id (NULL id is one group)."""
    return fact.groupBy("trip_id").agg(F.max("arrival_time").alias("max_arrival_time"))


def train_delay(fact: DataFrame) -> DataFrame:
    """Mean delay at each trip's last reported arrival, per route, for one day's fact."""
    return (
        last_stop_per_trip(fact)
        .groupBy("route_id")
        .agg(F.avg("trip_delay").cast("double").alias("mean_delay"))
    )


def daily_route_delay(facts: DataFrame) -> DataFrame:
    """``train_delay`` of every day of a multi-day fact, one row per day and route."""
    return (
        last_stop_per_trip(facts, ("date", "trip_id"))
        .groupBy("date", "route_id")
        .agg(F.avg("trip_delay").cast("double").alias("mean_delay"))
    )


def route_delay_trend(daily: DataFrame) -> DataFrame:
    """Change of each route's daily mean delay since its previous day with a value.

    A route has at most one row per calendar day, so each window partition is bounded by
    the number of days, however many trips the route carries.
    """
    w = Window.partitionBy("route_id").orderBy("date")
    previous_date = F.lag("date").over(w)
    previous_delay = F.lag("mean_delay").over(w)
    return daily.select(
        "date",
        "route_id",
        "mean_delay",
        previous_date.alias("previous_date"),
        (F.col("mean_delay") - previous_delay).alias("change"),
    )


def mean_delay_by_route_name(fact: DataFrame, routes_dimension: DataFrame) -> DataFrame:
    """Mean delay over all fact rows per route name, so routes sharing a name merge.

    The fact is summed up per route before it meets the names, so a route with a large share
    of the rows is not shuffled row by row. A route listed twice counts its rows twice.
    """
    per_route = fact.groupBy("route_id").agg(F.sum("trip_delay").alias("_sum"), F.count("trip_delay").alias("_n"))
    return (
        per_route.join(routes_dimension.select("route_id", "route_long_name"), "route_id")
        .groupBy("route_long_name")
        .agg(F.try_divide(F.sum("_sum"), F.sum("_n")).cast("double").alias("mean_trip_delay"))
    )


def rank_worst_first(by_name: DataFrame) -> DataFrame:
    """Route names by mean delay, worst first, NULL means last; ties by name."""
    return by_name.orderBy(F.desc_nulls_last("mean_trip_delay"), F.asc_nulls_last("route_long_name"))


def route_on_time_share(last_stops: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Share of last-stop rows per route with a delay at most ``threshold_seconds``."""
    return (
        last_stops.groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("last_stop_rows"),
            F.count_if(F.col("trip_delay") <= threshold_seconds).alias("on_time_rows"),
        )
        .withColumn("on_time_share", (F.col("on_time_rows") / F.col("last_stop_rows")).cast("double"))
    )


def route_delay_percentiles(last_stops: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the last-stop delay per route, from mergeable sketches.

    The values come from the route's own rows; the rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("trip_delay", [0.5, 0.9], accuracy)
    return (
        last_stops.groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "route_id",
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def approx_distinct_trips(facts: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct trips per day and route, from an HLL sketch per group.

    Small groups are counted exactly by the sketch's list mode; larger ones carry about
    1.6 % standard error. The sketches merge, so daily ones can be combined for any span.
    """
    return facts.groupBy("date", "route_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", lg_k)).cast("bigint").alias("distinct_trips")
    )


def delay_histogram(facts: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Row counts per route and delay bucket ``floor(d / bucket) * bucket``."""
    bucket = F.floor(F.col("trip_delay") / bucket_seconds).cast("bigint") * bucket_seconds
    return (
        facts.where(F.col("arrival_time").isNotNull())
        .groupBy("route_id", bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def delay_by_local_hour(facts: DataFrame) -> DataFrame:
    """Row count and mean delay per route and local hour of arrival."""
    return (
        facts.where(F.col("arrival_time").isNotNull())
        .groupBy("route_id", local_hour("arrival_time").alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("trip_delay").cast("double").alias("mean_delay"))
    )


def delay_by_stop(latest_updates: DataFrame, stops_in_effect: DataFrame) -> DataFrame:
    """Update count and mean arrival delay per stop, with the stop's name.

    The per-stop aggregate is partial before the shuffle, so a hub stop holding a large
    share of the updates does not load one task; names join after aggregation.
    """
    per_stop = (
        latest_updates.where(F.col("arrival_time").isNotNull() & (F.col("stop_id") != ""))
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("updates"), F.avg("arrival_delay").cast("double").alias("mean_arrival_delay"))
    )
    names = stops_in_effect.groupBy("stop_id").agg(F.min("stop_name").alias("stop_name"))
    return per_stop.join(names, "stop_id", "left").select("stop_id", "stop_name", "updates", "mean_arrival_delay")


def trip_delay_gain(latest_updates: DataFrame) -> DataFrame:
    """Delay gained between each trip's first and last reported arrival in a snapshot."""
    rows = latest_updates.where(F.col("arrival_time").isNotNull())
    bounds = rows.groupBy("trip_id").agg(
        F.min("arrival_time").alias("_first"),
        F.max("arrival_time").alias("_last"),
        F.count(F.lit(1)).alias("stops"),
    )
    at = rows.join(bounds, "trip_id")
    return (
        at.groupBy("trip_id")
        .agg(
            F.avg(F.when(F.col("arrival_time") == F.col("_first"), F.col("arrival_delay"))).alias("first_delay"),
            F.avg(F.when(F.col("arrival_time") == F.col("_last"), F.col("arrival_delay"))).alias("last_delay"),
            F.first("stops").alias("stops"),
        )
        .select(
            "trip_id",
            F.col("first_delay").cast("double").alias("first_delay"),
            F.col("last_delay").cast("double").alias("last_delay"),
            (F.col("last_delay") - F.col("first_delay")).cast("double").alias("gain"),
            "stops",
        )
    )


def worst_trips_per_route(last_stops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` trips of each route with the greatest final delay (ties by trip id).

    A rank filter over a window lets Spark cut each partition to ``k`` rows per route before
    the shuffle, so a route with a large share of the trips sends only ``k`` rows per task.
    """
    finals = last_stops.groupBy("route_id", "trip_id").agg(F.avg("trip_delay").cast("double").alias("final_delay"))
    w = Window.partitionBy("route_id").orderBy(F.desc_nulls_last("final_delay"), F.asc("trip_id"))
    return (
        finals.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("route_id", "rank", "trip_id", "final_delay")
    )


def route_delay_by_direction(updates_with_trips: DataFrame) -> DataFrame:
    """Last-stop mean delay per route and direction, to see delays building up one way.

    ``updates_with_trips`` are a day's updates joined to their trips (route and direction).
    """
    fact = updates_with_trips.select(
        "trip_id", "route_id", "direction_id", "arrival_time", F.col("arrival_delay").alias("trip_delay")
    )
    return (
        last_stop_per_trip(fact)
        .groupBy("route_id", "direction_id")
        .agg(F.count(F.lit(1)).alias("last_stop_rows"), F.avg("trip_delay").cast("double").alias("mean_delay"))
    )


def delay_change_by_segment(latest_updates: DataFrame) -> DataFrame:
    """Mean change of arrival delay between consecutive reported stops, per stop pair.

    A trip's reported stops are ordered by arrival time (then stop id); each stop and the next
    form a segment. Positive means delay gained over the segment, negative recovered. The
    window holds one trip's stops of one snapshot; repeated rows count once.
    """
    rows = latest_updates.where(F.col("arrival_time").isNotNull() & (F.col("stop_id") != "")).distinct()
    w = Window.partitionBy("trip_id").orderBy("arrival_time", "stop_id")
    pairs = rows.select(
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(w).alias("to_stop_id"),
        (F.lead("arrival_delay").over(w) - F.col("arrival_delay")).alias("_change"),
    ).where(F.col("to_stop_id").isNotNull())
    return pairs.groupBy("from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("segments"), F.avg("_change").cast("double").alias("mean_delay_change")
    )


def route_delay_by_weekday(facts: DataFrame) -> DataFrame:
    """Last-stop mean delay per route and weekday (0 Monday to 6 Sunday) over many days.

    Each day's last stops are taken within that day; the days covered are counted per group.
    """
    return (
        last_stop_per_trip(facts, ("date", "trip_id"))
        .groupBy("route_id", F.weekday("date").alias("weekday"))
        .agg(
            F.countDistinct("date").alias("days"),
            F.count(F.lit(1)).alias("last_stop_rows"),
            F.avg("trip_delay").cast("double").alias("mean_delay"),
        )
    )


def stop_delay_percentiles(latest_updates: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of arrival delay per stop, from mergeable sketches.

    Rows without an arrival time or a stop id are left out. A hub stop holding a large share
    of the updates is summarised map-side before the shuffle like any other stop.
    """
    q = F.percentile_approx("arrival_delay", [0.5, 0.9], accuracy)
    return (
        latest_updates.where(F.col("arrival_time").isNotNull() & (F.col("stop_id") != ""))
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("updates"), q.alias("_q"))
        .select(
            "stop_id",
            "updates",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def operator_punctuality(trips: DataFrame, agencies: DataFrame, late: int = 300) -> DataFrame:
    """Trips, late trips and mean final delay per route, per operator and for the network.

    ``trips`` has one row per trip with ``agency_id``, ``route_id`` and ``delay``. All levels
    come from one pass; trips without an operator or route form groups of their own, told
    apart from the totals by ``level``.
    """
    levels = trips.groupingSets([[], ["agency_id"], ["agency_id", "route_id"]], "agency_id", "route_id").agg(
        F.grouping_id().alias("_totals"), F.count(F.lit(1)).alias("trips"), F.count_if(F.col("delay") > late).alias("late_trips"),
        F.avg("delay").alias("mean_delay"),
    )
    level = F.when(F.col("_totals") == 3, "network").when(F.col("_totals") == 1, "agency").otherwise("route")
    return levels.join(agencies.select("agency_id", "agency_name"), "agency_id", "left").select(
        level.alias("level"), "agency_id", "agency_name", "route_id", "trips", "late_trips", "mean_delay"
    )
