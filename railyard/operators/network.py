"""Graph questions over one timetable load, as iterative Spark jobs.

Both algorithms repeat a few joins and aggregates until nothing changes. Each round's
state is checkpointed to the session's shared checkpoint folder, which cuts the lineage
(so plans do not grow with the rounds) and lets a lost executor's work be re-read instead
of recomputed from the first round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.columns import clock_seconds
from railyard.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def interchange_edges(stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Undirected links: stop to parent station, and transfers other than type 3."""
    parent = stops.where(F.col("parent_station").isNotNull()).select(
        F.col("stop_id").alias("a"), F.col("parent_station").alias("b")
    )
    walk = transfers.where(F.col("transfer_type").isNull() | (F.col("transfer_type") != 3)).select(
        F.col("from_stop_id").alias("a"), F.col("to_stop_id").alias("b")
    )
    links = parent.unionByName(walk)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where(F.col("a") != F.col("b")).distinct()


def interchange_nodes(stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every stop id, parent station and transfer end of the load."""
    ids = (
        stops.select(F.col("stop_id").alias("node"))
        .unionByName(stops.select(F.col("parent_station").alias("node")))
        .unionByName(transfers.select(F.col("from_stop_id").alias("node")))
        .unionByName(transfers.select(F.col("to_stop_id").alias("node")))
    )
    return ids.where(F.col("node").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component: ``(node, label)``.

    Min-label propagation with pointer jumping: every round a node takes the least label
    among itself and its neighbours, then the label of its label. Labels only decrease
    and stay inside the component, so the fixpoint labels each component by its minimum.
    """
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    labels = _checkpoint(nodes.select("node", F.col("node").alias("label")))
    while True:
        neighbour = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy(edges["a"].alias("node"))
            .agg(F.min("label").alias("_nl"))
        )
        stepped = labels.join(neighbour, "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "node", F.least("label", F.coalesce("_hop", "label")).alias("label")
        )
        jumped = _checkpoint(jumped)
        unchanged = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).isEmpty()
        labels = jumped
        if unchanged:
            break
    edges.unpersist()
    return labels


def station_transfer_groups(stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Interchange group of every stop: the smallest id linked to it, and the group's size."""
    labels = connected_components(interchange_nodes(stops, transfers), interchange_edges(stops, transfers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("stop_id"), F.col("label").alias("group_id"), "group_size"
    )


def earliest_arrivals(calls: DataFrame, walks: DataFrame, origin: str, start_second: int) -> DataFrame:
    """Earliest arrival at every stop reachable from ``origin`` at ``start_second``.

    ``calls``: ``(trip_id, stop_id, stop_sequence, arrival, departure)`` in seconds of the
    running trips; ``walks``: ``(from_stop_id, to_stop_id, walk_seconds)``.

    Rounds relax from the stops improved in the previous round only: boarding a trip at
    its earliest reachable call, riding to every later call, or walking a transfer. The
    state is one row per reached stop.
    """
    spark = calls.sparkSession
    calls = calls.persist(StorageLevel.MEMORY_AND_DISK)
    walks = walks.persist(StorageLevel.MEMORY_AND_DISK)
    best = _checkpoint(spark.createDataFrame([(origin, int(start_second))], "stop_id string, t bigint").where("stop_id is not null"))
    frontier = best
    while True:
        boardings = (
            calls.join(frontier, "stop_id")
            .where(F.col("departure").isNotNull() & (F.col("departure") >= F.col("t")))
            .groupBy("trip_id")
            .agg(F.min("stop_sequence").alias("_board"))
        )
        rides = (
            calls.join(boardings, "trip_id")
            .where((F.col("stop_sequence") > F.col("_board")) & F.col("arrival").isNotNull())
            .select("stop_id", F.col("arrival").alias("t"))
        )
        walked = frontier.join(walks, frontier["stop_id"] == walks["from_stop_id"]).select(
            F.col("to_stop_id").alias("stop_id"), (F.col("t") + F.col("walk_seconds")).alias("t")
        )
        offers = rides.unionByName(walked).groupBy("stop_id").agg(F.min("t").alias("_offer"))
        improved = offers.join(best, "stop_id", "left").where(
            F.col("t").isNull() | (F.col("_offer") < F.col("t"))
        ).select("stop_id", F.col("_offer").alias("t"))
        improved = _checkpoint(improved)
        if improved.isEmpty():
            break
        best = _checkpoint(
            best.join(improved.withColumnRenamed("t", "_new"), "stop_id", "full_outer").select(
                "stop_id", F.least("t", "_new").alias("t")
            )
        )
        frontier = improved
    calls.unpersist()
    walks.unpersist()
    return best.select("stop_id", F.col("t").alias("earliest_arrival"))


def trip_calls(stop_times: DataFrame) -> DataFrame:
    """Calls with clock times in seconds; calls without a stop, a stop sequence or a time are left out."""
    calls = stop_times.where(F.col("stop_id").isNotNull() & F.col("stop_sequence").isNotNull()).select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        clock_seconds("arrival_time").alias("arrival"),
        clock_seconds("departure_time").alias("departure"),
    )
    return calls.where(F.col("arrival").isNotNull() & F.col("departure").isNotNull())


def transfer_walks(transfers: DataFrame) -> DataFrame:
    """Directed walks of transfers other than type 3; an unset time is 0 seconds."""
    allowed = F.col("transfer_type").isNull() | (F.col("transfer_type") != 3)
    return transfers.where(allowed & F.col("to_stop_id").isNotNull()).select(
        "from_stop_id", "to_stop_id", F.coalesce("min_transfer_time", F.lit(0)).cast("bigint").alias("walk_seconds")
    )
