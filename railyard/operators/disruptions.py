"""What delays do to passengers: missed connections, long disruptions, and how far to trust the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How long after the earliest possible change a departure still counts as the connection.
CONNECTION_SECONDS = 600
# An arrival this late belongs to a disruption, which lasts while such arrivals keep coming.
DISRUPTED_SECONDS = 900
EPISODE_GAP_SECONDS = 1800
# A stop's late arrivals are ordered within slices of this length, never all in one task.
SLICE_SECONDS = 6 * 3600


def seconds(wall_clock: str) -> Column:
    """Seconds of a zone-less timestamp since the start of 1970."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(wall_clock))


def _events(updates: DataFrame, kind: str) -> DataFrame:
    """Distinct arrivals or departures with their reported and planned time in seconds."""
    at = seconds(f"{kind}_time")
    known = updates.where(F.col(f"{kind}_time").isNotNull() & (F.col("stop_id") != ""))
    return known.select("trip_id", "stop_id", at.alias("reported"), (at - F.col(f"{kind}_delay")).alias("planned")).distinct()


def shortest_walks(stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """``(from_stop_id, to_stop_id, walk)``: seconds to change stops; staying at a stop takes none."""
    open_ = transfers.where(~F.col("transfer_type").eqNullSafe(3))
    walks = open_.select("from_stop_id", "to_stop_id", F.coalesce("min_transfer_time", F.lit(0)).alias("walk"))
    own = stops.select(F.col("stop_id").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"), F.lit(0).cast("long").alias("walk"))
    return walks.unionByName(own.distinct()).groupBy("from_stop_id", "to_stop_id").agg(F.min("walk").alias("walk"))


def walks_with_trains(arrivals: DataFrame, departures: DataFrame, transfers: DataFrame) -> DataFrame:
    """The shortest walks between stops with trains, with the number of ``arrivals`` and ``departures``."""
    coming = arrivals.groupBy(F.col("stop_id").alias("from_stop_id")).agg(F.count(F.lit(1)).alias("arrivals"))
    leaving = departures.groupBy(F.col("stop_id").alias("to_stop_id")).agg(F.count(F.lit(1)).alias("departures"))
    return shortest_walks(arrivals, transfers).join(coming, "from_stop_id").join(leaving, "to_stop_id")


def missed_connections(updates: DataFrame, transfers: DataFrame, within: int = CONNECTION_SECONDS) -> DataFrame:
    """Planned connections per pair of stops, and how many are missed as reported.

    ``updates`` is one snapshot. Trains are dealt into time bins as long as a connection may
    take, and each meets only the two bins its connections can lie in, so a hub's trains are
    never all compared with each other. Of the two stops of a walk, the one with fewer trains
    has them repeated for the walk; a hub with many walks does not repeat its own for each.
    """
    arrivals, departures = _events(updates, "arrival"), _events(updates, "departure")
    coming = arrivals.withColumnRenamed("stop_id", "from_stop_id")
    leaving = departures.withColumnsRenamed({"stop_id": "to_stop_id", "trip_id": "next_trip_id", "planned": "leaves", "reported": "left"})
    walks = walks_with_trains(arrivals, departures, transfers)

    def time_bin(at: Column) -> Column:
        return F.floor(at / within)

    def either(first: Column, second: Column) -> Column:
        return F.explode(F.array(first, second))

    planned, leaves, walk = F.col("planned"), F.col("leaves"), F.col("walk")
    to_departures = (
        coming.join(walks.where("arrivals <= departures"), "from_stop_id").withColumn("bin", time_bin(planned + walk))
        .join(leaving.withColumn("bin", either(time_bin(leaves), time_bin(leaves) - 1)), ["to_stop_id", "bin"])
    )
    to_arrivals = (
        leaving.join(walks.where("arrivals > departures"), "to_stop_id").withColumn("bin", time_bin(leaves - walk))
        .join(coming.withColumn("bin", either(time_bin(planned), time_bin(planned) + 1)), ["from_stop_id", "bin"])
    )
    connections = to_departures.unionByName(to_arrivals).where(
        (leaves - walk - planned).between(0, within) & (F.col("trip_id") != F.col("next_trip_id"))
    )
    missed = F.count_if(F.col("left") - F.col("reported") < F.col("walk"))
    counted = connections.groupBy("from_stop_id", "to_stop_id").agg(F.count(F.lit(1)).alias("connections"), missed.alias("missed"))
    return counted.withColumn("missed_share", F.col("missed") / F.col("connections"))


def delay_episodes(updates: DataFrame, late: int = DISRUPTED_SECONDS, gap: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Unbroken spells of late arrivals per stop: ``(stop_id, start_time, end_time, trips, max_delay)``.

    An arrival begins a spell if none came at most ``gap`` seconds before it. Arrivals are
    ordered within slices of six hours; from one slice to the next go only its last arrival
    and its last beginning.
    """
    rows = (
        updates.where(F.col("arrival_time").isNotNull() & (F.col("stop_id") != "") & (F.col("arrival_delay") >= late))
        .select("stop_id", "trip_id", "arrival_time", "arrival_delay")
        .withColumn("slice", F.floor(seconds("arrival_time") / SLICE_SECONDS))
    )
    slices = Window.partitionBy("stop_id").orderBy("slice")
    within = Window.partitionBy("stop_id", "slice").orderBy("arrival_time")

    def carried(edge: DataFrame, name: str) -> DataFrame:
        """The latest value of the slices before each slice."""
        earlier = F.last(name, ignorenulls=True).over(slices.rowsBetween(Window.unboundedPreceding, -1))
        return edge.select("stop_id", "slice", earlier.alias(f"{name}_before"))

    last = rows.groupBy("stop_id", "slice").agg(F.max("arrival_time").alias("last"))
    previous = F.coalesce(F.lag("arrival_time").over(within), F.col("last_before"))
    begins = F.col("previous").isNull() | (seconds("arrival_time") - seconds("previous") > gap)
    begun = (
        rows.join(carried(last, "last"), ["stop_id", "slice"])
        .withColumn("previous", previous)
        .withColumn("begin", F.when(begins, F.col("arrival_time")))
    )
    opened = begun.groupBy("stop_id", "slice").agg(F.max("begin").alias("begin"))
    start = F.coalesce(F.last("begin", ignorenulls=True).over(within), F.col("begin_before"))
    return (
        begun.join(carried(opened, "begin"), ["stop_id", "slice"])
        .withColumn("start_time", start)
        .groupBy("stop_id", "start_time")
        .agg(F.max("arrival_time").alias("end_time"), F.count_distinct("trip_id").alias("trips"), F.max("arrival_delay").alias("max_delay"))
    )


def prediction_accuracy(updates: DataFrame) -> DataFrame:
    """Error of predicted arrival delays by whole hours ahead of the arrival.

    A call is a trip at a stop at a planned time. Its latest report is the outcome if the
    train had arrived by then; each earlier one is compared with that outcome alone, so the
    work grows with the reports and not with their pairs.
    """
    at = seconds("arrival_time")
    reports = (
        updates.where(F.col("arrival_time").isNotNull() & (F.col("stop_id") != ""))
        .groupBy("trip_id", "stop_id", (at - F.col("arrival_delay")).alias("planned"), seconds("recuperation_date").alias("seen"))
        .agg(F.max("arrival_delay").alias("delay"))
    )
    call = Window.partitionBy("trip_id", "stop_id", "planned")
    judged = reports.withColumn("outcome", F.max(F.struct("seen", "delay")).over(call)).withColumn(
        "arrived", F.col("planned") + F.col("outcome.delay")
    )
    error = F.col("delay") - F.col("outcome.delay")
    predictions = judged.where((F.col("arrived") <= F.col("outcome.seen")) & (F.col("seen") < F.col("arrived")))
    return predictions.groupBy(F.floor((F.col("arrived") - F.col("seen")) / 3600).alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_absolute_error")
    )
