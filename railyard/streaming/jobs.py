"""Incremental jobs over arriving data, with Structured Streaming.

Each job writes its micro-batches with ``foreachBatch``. A batch writes only to a folder
named by its batch id, in overwrite mode, so a batch replayed after a failure replaces its
own earlier attempt: together with the checkpointed progress next to the output, every
input is counted exactly once however often the job stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railyard import schemas
from railyard.operators import analytics, realtime as rt, warehouse
from railyard.sinks.writes import replace_partitions
from railyard.sources.objects import relative_path


# The fixed schema of Spark's binaryFile source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


# Snapshot bytes that one micro-batch takes up. A backlog of any number of files is then worked
# off in few batches, each of which fits the cluster's memory and keeps all its cores busy.
BATCH_BYTES = 256 * 1024 * 1024


def snapshot_stream(spark: SparkSession, bronze_root: str, pattern: str = "*.pb",
                    files_per_batch: int | None = None) -> DataFrame:
    """New snapshot files under ``bronze_root`` as a stream of ``(path, length, content)``.

    ``path`` is relative to ``bronze_root``'s parent layout (as stored in bronze). A batch
    takes ``files_per_batch`` files or, by default, as many as hold ``BATCH_BYTES``.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.load(bronze_root)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_incremental_trip_updates(spark: SparkSession, bronze_root: str, path_root: str, out_root: str,
                                   files_per_batch: int | None = None, available_now: bool = True,
                                   pattern: str = "*.pb") -> StreamingQuery:
    """Decode each new snapshot and append its stop updates to ``<out_root>/updates``.

    ``path`` in the output is the snapshot's path relative to ``path_root``. Unparsable
    snapshots go to ``<out_root>/rejects``. Progress is kept in ``<out_root>/_progress``.
    """
    from railyard.sources.workers import ship_package

    ship_package(spark)
    stream = snapshot_stream(spark, bronze_root, pattern, files_per_batch).select(
        relative_path("path", path_root).alias("path"), "length", "content"
    )

    # Readers find an empty table before the first snapshot arrives.
    nothing = spark.createDataFrame([], INCREMENTAL_UPDATES)
    nothing.write.mode("ignore").parquet(_batch_folder(f"{out_root}/updates", -1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = rt.decode_snapshots(batch).persist()
        try:
            rt.stop_updates_with_path(decoded).write.mode("overwrite").parquet(
                _batch_folder(f"{out_root}/updates", batch_id))
            rt.rejects(decoded).write.mode("overwrite").parquet(_batch_folder(f"{out_root}/rejects", batch_id))
        finally:
            decoded.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_root}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


INCREMENTAL_UPDATES = T.StructType(
    [T.StructField("path", T.StringType())] + schemas.TRIP_UPDATES_DATED.fields
)


def incremental_updates(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything the incremental job has appended so far."""
    return spark.read.schema(INCREMENTAL_UPDATES).parquet(f"{out_root}/updates").select(
        *[f.name for f in INCREMENTAL_UPDATES.fields]
    )


def update_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Silver stop-update files arriving under ``landing`` as a stream."""
    reader = spark.readStream.schema(schemas.TRIP_UPDATES_DATED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def start_streaming_train_delay(spark: SparkSession, updates: DataFrame, trips: DataFrame, out_root: str,
                                available_now: bool = True) -> StreamingQuery:
    """Keep ``train_delay`` per day current as stop updates arrive.

    Each batch's rows are stored under ``<out_root>/state``; then the days it touched are
    recomputed from all stored rows of those days (their latest snapshot only) and replace
    those days in ``<out_root>/train_delay``. A later snapshot of a day thus replaces the
    earlier one, whatever the arrival order, and no single day's rows pass through one task.
    """
    state_root = f"{out_root}/state"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("date").parquet(_batch_folder(state_root, batch_id))
        stored = spark.read.schema(
            T.StructType(schemas.TRIP_UPDATES_DATED.fields + [T.StructField("batch_id", T.LongType())])
        ).parquet(state_root)
        touched = [r.date for r in stored.where(F.col("batch_id") == batch_id).select("date").distinct().collect()]
        rows = stored.where(F.col("date").isin(touched)).drop("batch_id")
        facts = warehouse.facts_for_days(rows, trips)
        replace_partitions(analytics.daily_route_delay(facts), f"{out_root}/train_delay", days=touched)

    writer = updates.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_root}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def streaming_train_delay_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The per-day ``train_delay`` kept current by the streaming job under ``out_root``."""
    schema = "route_id string, mean_delay double, date date"
    return spark.read.schema(schema).parquet(f"{out_root}/train_delay").select("date", "route_id", "mean_delay")


def start_hourly_delay_stream(spark: SparkSession, updates: DataFrame, out_root: str,
                              available_now: bool = True) -> StreamingQuery:
    """Updates and mean arrival delay per UTC hour of arrival, counting late rows too.

    No watermark drops late rows, so the state keeps one row per hour window; that is
    bounded by the span of time covered, not by the number of updates. Each batch's full
    result (complete mode, one row per hour) replaces the stored result table.
    """
    hourly = (
        updates.where(F.col("arrival_time").isNotNull())
        .groupBy(F.window("arrival_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("updates"), F.avg("arrival_delay").alias("mean_arrival_delay"))
        .select(F.col("w.start").alias("window_start"), "updates", "mean_arrival_delay")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/hourly")

    writer = (
        hourly.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_root}/_progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def hourly_delay_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The hourly update counts and mean delays stored by the streaming job under ``out_root``."""
    return spark.read.schema("window_start timestamp_ntz, updates bigint, mean_arrival_delay double").parquet(
        f"{out_root}/hourly"
    )



ALERTS = "date date, trip_id string, first_reported timestamp_ntz, delay bigint"


def start_late_trip_alerts(spark: SparkSession, updates: DataFrame, out_root: str, late: int = 900,
                           available_now: bool = True) -> StreamingQuery:
    """Raise an alert as soon as a snapshot reports a trip more than ``late`` seconds late.

    The state holds one row per late trip and day: its earliest snapshot with such a report
    and the greatest delay there. Each batch appends the rows that it raised or confirmed to
    ``<out_root>/alerts``; an earlier snapshot that arrives later lowers the row, so readers
    take the earliest one of each trip and day. Trips on time take up no state.
    """
    delay = F.greatest("arrival_delay", "departure_delay")
    # The least of (time, negative delay) is the greatest delay of the earliest snapshot.
    alerts = updates.where(delay > late).groupBy("date", "trip_id").agg(
        F.min(F.struct("recuperation_date", (-delay).alias("early"))).alias("first")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "date", "trip_id", F.col("first.recuperation_date").alias("first_reported"), (-F.col("first.early")).alias("delay")
        )
        rows.write.mode("overwrite").parquet(_batch_folder(f"{out_root}/alerts", batch_id))

    writer = alerts.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", f"{out_root}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def late_trip_alerts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The alert of each late trip and day raised so far under ``out_root``."""
    raised = spark.read.schema(ALERTS).parquet(f"{out_root}/alerts")
    first = F.min(F.struct("first_reported", (-F.col("delay")).alias("early"))).alias("first")
    return raised.groupBy("date", "trip_id").agg(first).select(
        "date", "trip_id", "first.first_reported", (-F.col("first.early")).alias("delay")
    )
