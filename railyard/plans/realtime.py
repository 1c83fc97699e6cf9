"""Jobs over stored realtime snapshots (the ``rt_snapshots`` table of a data root).

The step-by-step views (decode, entity kinds, flatten, defaults, epochs, typed rows,
rejects) return DataFrames; ``ingest_trip_updates`` and ``write_silver_updates`` also land the
snapshots in bronze and write the silver update table, replacing only the days they write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import schemas
from railyard.functions.columns import as_date, local_date, path_date
from railyard.operators import realtime as rt
from railyard.plans.defaults import known_day
from railyard.session import blob_batches, fresh_root
from railyard.sinks.writes import read_partitioned, replace_partitions
from railyard.sources.tables import TableSet


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return rt.decode_snapshots(TableSet(spark, root).rt_snapshots)


def decode_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per trip entity of every snapshot that parses."""
    return rt.trip_entities(_decoded(spark, root))


def decode_with_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Nested trip entities of every snapshot; unparsable snapshots go to a rejects table.

    Decoding runs once: the nested rows and the rejects are written side by side under
    ``<out_root>/silver`` and the nested rows are returned read back.
    """
    out_root = out_root or fresh_root(spark, "decode_trip_updates")
    with blob_batches(spark):
        decoded = _decoded(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rt.rejects(decoded).write.mode("overwrite").parquet(f"{out_root}/silver/trip_update_rejects")
            rt.trip_entities(decoded).write.mode("overwrite").parquet(f"{out_root}/silver/trip_entities")
        finally:
            decoded.unpersist()
    return spark.read.parquet(f"{out_root}/silver/trip_entities")


def filter_trip_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every entity of the snapshots that parse, with whether it carries a trip update."""
    return rt.entity_kinds(_decoded(spark, root))


def flatten_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    """One row per stop of each trip entity, raw epochs and delays (NULL where unset)."""
    return rt.flatten_stops(rt.trip_entities(_decoded(spark, root))).drop("recuperation_date")


def default_missing_events(spark: SparkSession, root: str) -> DataFrame:
    """Flattened stops with absent events and unset values read as 0."""
    flat = rt.flatten_stops(rt.trip_entities(_decoded(spark, root))).drop("recuperation_date")
    return rt.default_missing_events(flat)


def zero_time_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Flattened stops with defaults applied and zero epochs turned into NULL."""
    flat = rt.flatten_stops(rt.trip_entities(_decoded(spark, root))).drop("recuperation_date")
    return rt.zero_times_to_null(rt.default_missing_events(flat))


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Stop and header epochs as UTC wall-clock timestamps, per flattened stop."""
    flat = rt.flatten_stops(rt.trip_entities(_decoded(spark, root)))
    converted = rt.epochs_to_timestamps(rt.zero_times_to_null(rt.default_missing_events(flat)))
    return converted.select("path", "trip_id", "position", "arrival_time", "departure_time", "recuperation_date")


def typed_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stop updates with the seven fixed columns of the silver table."""
    return rt.typed_stop_updates(_decoded(spark, root))


def stop_updates_with_path_of(spark: SparkSession, root: str) -> DataFrame:
    """The silver update rows of every stored snapshot, with the snapshot's path."""
    return rt.stop_updates_with_path(_decoded(spark, root))


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots that do not parse: path and length."""
    return rt.rejects(_decoded(spark, root))


def partition_date(spark: SparkSession, root: str) -> DataFrame:
    """The Europe/Paris day of each fetched object, snapshots and archives alike."""
    t = TableSet(spark, root)
    objects = t.rt_snapshots.select("path", "fetched_at").unionByName(
        t.timetable_archives.select("path", "fetched_at")
    )
    return objects.select("path", local_date("fetched_at").alias("date"))


PARTITION_DATE_SQL = """
SELECT path, CAST(timezone('Europe/Paris', fetched_at) AS DATE) AS date FROM rt_snapshots
UNION ALL
SELECT path, CAST(timezone('Europe/Paris', fetched_at) AS DATE) AS date FROM timetable_archives"""


def bronze_objects(objects: DataFrame, feed: str) -> DataFrame:
    """Fetched objects as bronze rows: feed, local fetch day, file name, length, bytes."""
    return objects.select(
        F.lit(feed).alias("feed"),
        local_date("fetched_at").alias("date"),
        F.substring_index("path", "/", -1).alias("name"),
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
    )


def land_raw_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store fetched archives and snapshots byte for byte in bronze, by local fetch day.

    Returns the bronze table read back. Writing a set of days again replaces exactly those.
    """
    t = TableSet(spark, root)
    out_root = out_root or fresh_root(spark, "land_raw_feeds")
    bronze = bronze_objects(t.timetable_archives, "timetable").unionByName(
        bronze_objects(t.rt_snapshots, "realtime")
    )
    path = f"{out_root}/bronze/objects"
    replace_partitions(bronze, path)
    return read_partitioned(spark, path, bronze.schema).select("feed", "date", "name", "length", "content")


def _bronze_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots as bronze rows under their folder day, bytes unchanged."""
    return snapshots.select(
        path_date("path", rt.SNAPSHOT_DAY_PATTERN).alias("date"),
        F.substring_index("path", "/", -1).alias("name"),
        "path",
        F.col("length").cast("bigint").alias("length"),
        "content",
        "fetched_at",
    )


def snapshot_days_of(snapshots: DataFrame) -> list:
    """Distinct folder days of the snapshots (a few values per run), for partition replacement."""
    rows = snapshots.select(path_date("path", rt.SNAPSHOT_DAY_PATTERN).alias("d")).distinct().collect()
    return sorted(r.d for r in rows if r.d is not None)


class CorruptSnapshots(RuntimeError):
    """Snapshots that do not parse, in strict mode; their paths are in the message."""


def run_trip_update_ingest(snapshots: DataFrame, out_root: str, days=None, strict: bool = False) -> dict:
    """Land snapshots in bronze, decode them and write silver updates and rejects.

    ``days`` (by default every folder day of ``snapshots``) are replaced in silver even when
    none of their snapshots yields a row, leaving an empty, typed day. Decoding runs
    once: its output is persisted for the silver and rejects writes. With ``strict``, any
    snapshot that does not parse stops the run before silver updates are written; the
    rejects table then lists all of them.
    """
    spark = snapshots.sparkSession
    if days is None:
        days = snapshot_days_of(snapshots)
    with blob_batches(spark), ThreadPoolExecutor(max_workers=2) as pool:
        landing = pool.submit(replace_partitions, _bronze_snapshots(snapshots), f"{out_root}/bronze/continue", days=days)
        decoded = rt.decode_snapshots(snapshots).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if strict:
                bad = rt.rejects(decoded).withColumn("date", path_date("path", rt.SNAPSHOT_DAY_PATTERN))
                number, first = bad.agg(F.count(F.lit(1)), F.min("path")).first()
                if number:
                    rejects_path = f"{out_root}/silver/trip_update_rejects"
                    replace_partitions(bad, rejects_path, days=days)
                    landing.result()
                    raise CorruptSnapshots(f"{number} snapshots do not parse, {first} first; all are listed in {rejects_path}")
            written = replace_partitions(rt.silver_stop_updates(decoded), f"{out_root}/silver/trip_updates", days=days, keep_days=True)
            rejected = rt.rejects(decoded).withColumn("date", path_date("path", rt.SNAPSHOT_DAY_PATTERN))
            replace_partitions(rejected, f"{out_root}/silver/trip_update_rejects", days=days)
        finally:
            decoded.unpersist()
        landing.result()
    return written


def silver_updates(spark: SparkSession, out_root: str) -> DataFrame:
    """The silver update table under ``out_root``."""
    return read_partitioned(spark, f"{out_root}/silver/trip_updates", schemas.TRIP_UPDATES_DATED)


def ingest_trip_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Decode every stored snapshot into the silver update table; returns it read back."""
    out_root = out_root or fresh_root(spark, "ingest_trip_updates")
    run_trip_update_ingest(TableSet(spark, root).rt_snapshots, out_root)
    return silver_updates(spark, out_root)


def snapshot_day(spark: SparkSession, root: str):
    """The latest folder day among the stored snapshots, as a DATE column."""
    snaps = TableSet(spark, root).rt_snapshots
    return snaps.select(F.max(path_date("path", rt.SNAPSHOT_DAY_PATTERN))).scalar()


def write_silver_updates(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Replace day ``day``'s silver partition with the updates of its snapshots.

    Returns partition ``day`` read back. A rerun replaces the partition, so it holds each
    row once; a day none of whose snapshots parses is left empty.
    """
    snaps = TableSet(spark, root).rt_snapshots
    day = known_day(day, snaps, path_date("path", rt.SNAPSHOT_DAY_PATTERN))
    out_root = out_root or fresh_root(spark, "write_silver_updates")
    of_day = snaps.where(path_date("path", rt.SNAPSHOT_DAY_PATTERN) == as_date(day))
    run_trip_update_ingest(of_day, out_root, days=[day])
    return silver_updates(spark, out_root).where(F.col("date") == as_date(day))

