"""Realtime snapshots (GTFS-Realtime ``FeedMessage`` protobufs) to flat stop updates.

Decoding runs on the executors in ``mapInArrow``: each task parses its snapshots with the
protobuf runtime and emits Arrow batches of nested rows, one per feed entity, plus one
status row per snapshot saying whether it parsed. Everything after decoding (choosing trip
entities, flattening stops, defaults, epoch conversion) is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.columns import (
    default_missing_event,
    epoch_to_timestamp,
    path_date,
    zero_time_to_null,
)
from railyard.schemas import STOP_TIME_UPDATE

# Field numbers of the GTFS-Realtime messages that the decoder reads (public specification):
# FeedMessage: header = 1, entity = 2 (repeated)
# FeedHeader: gtfs_realtime_version = 1 (required string), timestamp = 3 (uint64)
# FeedEntity: id = 1 (required string), trip_update = 3
# TripUpdate: trip = 1, stop_time_update = 2 (repeated)
# TripDescriptor: trip_id = 1
# StopTimeUpdate: arrival = 2, departure = 3, stop_id = 4
# StopTimeEvent: delay = 1 (int32), time = 2 (int64)
GTFS_REALTIME_FIELDS = {
    "FeedMessage": [("header", 1, "required", "FeedHeader"), ("entity", 2, "repeated", "FeedEntity")],
    "FeedHeader": [("gtfs_realtime_version", 1, "required", "string"), ("timestamp", 3, "optional", "uint64")],
    "FeedEntity": [("id", 1, "required", "string"), ("trip_update", 3, "optional", "TripUpdate")],
    "TripUpdate": [("trip", 1, "optional", "TripDescriptor"), ("stop_time_update", 2, "repeated", "StopTimeUpdate")],
    "TripDescriptor": [("trip_id", 1, "optional", "string")],
    "StopTimeUpdate": [
        ("arrival", 2, "optional", "StopTimeEvent"),
        ("departure", 3, "optional", "StopTimeEvent"),
        ("stop_id", 4, "optional", "string"),
    ],
    "StopTimeEvent": [("delay", 1, "optional", "int32"), ("time", 2, "optional", "int64")],
}

_PROTO_PACKAGE = "railyard.gtfs_realtime"

# Snapshot folder day in a bronze path: .../date=YYYY-MM-DD/<file>
SNAPSHOT_DAY_PATTERN = r"date=(\d{4}-\d{2}-\d{2})/"

# Rows and their stops per Arrow batch emitted by the decoder; bounds the memory of a Python worker.
DECODE_BATCH_ROWS = 8192

DECODED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("entity_index", T.IntegerType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("has_trip_update", T.BooleanType()),
        T.StructField("recuperation_date", T.LongType()),
        T.StructField("stops", T.ArrayType(STOP_TIME_UPDATE)),
    ]
)

def feed_message_class():
    """A ``FeedMessage`` class built from ``GTFS_REALTIME_FIELDS`` in a private descriptor pool.

    Decoding tasks build it once per task; nothing is shared between tasks or pickled.
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(
        name="railyard_gtfs_realtime.proto", package=_PROTO_PACKAGE, syntax="proto2"
    )
    labels = {
        "optional": descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL,
        "required": descriptor_pb2.FieldDescriptorProto.LABEL_REQUIRED,
        "repeated": descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED,
    }
    scalars = {
        "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
        "uint64": descriptor_pb2.FieldDescriptorProto.TYPE_UINT64,
        "int64": descriptor_pb2.FieldDescriptorProto.TYPE_INT64,
        "int32": descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
    }
    for message, fields in GTFS_REALTIME_FIELDS.items():
        m = fdp.message_type.add(name=message)
        for name, number, label, kind in fields:
            f = m.field.add(name=name, number=number, label=labels[label])
            if kind in scalars:
                f.type = scalars[kind]
            else:
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".{_PROTO_PACKAGE}.{kind}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PROTO_PACKAGE}.FeedMessage"))


def decode_snapshot(path: str, length: int, content: bytes, message_class=None) -> Iterator[tuple]:
    """Rows for one snapshot: a status row, then one row per entity if it parsed.

    A row has the columns of ``DECODED``; ``stops`` are still the messages of the feed.
    """
    message = (message_class or feed_message_class())()
    try:
        message.ParseFromString(content)
    except Exception:
        yield path, length, False, None, None, None, None, None
        return
    header_time = message.header.timestamp
    yield path, length, True, None, None, None, None, None
    for index, entity in enumerate(message.entity):
        has_update = entity.HasField("trip_update")
        stops = entity.trip_update.stop_time_update if has_update else None
        yield path, length, True, index, entity.id, has_update, header_time, stops


def _events(updates: list, name: str):
    """The arrival or departure events of stop updates as an Arrow array of time and delay."""
    import pyarrow as pa

    events = [getattr(u, name) if u.HasField(name) else None for u in updates]
    # Only a 0 can stand for an unset field.
    times = [e and (e.time or (0 if e.HasField("time") else None)) for e in events]
    delays = [e and (e.delay or (0 if e.HasField("delay") else None)) for e in events]
    return pa.StructArray.from_arrays(
        [pa.array(times, pa.int64()), pa.array(delays, pa.int64())], ["time", "delay"], mask=pa.array([e is None for e in events], pa.bool_())
    )


def _decoded_batch(rows: list[tuple]):
    """Decoded rows as an Arrow batch, built column by column."""
    import pyarrow as pa

    schema = _arrow_schema()
    *columns, stops = zip(*rows)
    updates, starts = [], []
    for listed in stops:
        starts.append(None if listed is None else len(updates))
        updates.extend(listed or ())
    values = pa.StructArray.from_arrays(
        [pa.array([u.stop_id for u in updates], pa.string()), _events(updates, "departure"), _events(updates, "arrival")],
        ["stop_id", "departure", "arrival"],
    )
    lists = pa.ListArray.from_arrays(pa.array([*starts, len(updates)], pa.int32()), values)
    arrays = [pa.array(column, field.type) for column, field in zip(columns, schema)]
    return pa.RecordBatch.from_arrays([*arrays, lists.cast(schema.field("stops").type)], schema=schema)


def _decode_batches(batches):
    message_class = feed_message_class()
    rows: list[tuple] = []
    held = 0
    for batch in batches:
        # One snapshot at a time leaves the batch, so that its contents are never held twice.
        for path, length, content in zip(*(batch.column(name) for name in ("path", "length", "content"))):
            for row in decode_snapshot(path.as_py(), length.as_py(), content.as_py(), message_class):
                rows.append(row)
                held += 1 + len(row[-1] or ())
                if held >= DECODE_BATCH_ROWS:
                    yield _decoded_batch(rows)
                    rows, held = [], 0
    if rows:
        yield _decoded_batch(rows)


def _arrow_schema():
    import pyarrow as pa

    event = pa.struct([("time", pa.int64()), ("delay", pa.int64())])
    stop = pa.struct([("stop_id", pa.string()), ("departure", event), ("arrival", event)])
    return pa.schema(
        [
            ("path", pa.string()),
            ("length", pa.int64()),
            ("parsed", pa.bool_()),
            ("entity_index", pa.int32()),
            ("entity_id", pa.string()),
            ("has_trip_update", pa.bool_()),
            ("recuperation_date", pa.int64()),
            ("stops", pa.list_(stop)),
        ]
    )


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Status and entity rows of every snapshot (columns ``path``, ``length``, ``content``).

    Only the three columns enter the Python workers. Snapshots are independent, so the
    work spreads over as many tasks as the input has partitions.
    """
    from railyard.sources.workers import ship_package, spread_objects

    ship_package(snapshots.sparkSession)
    selected = snapshots.select("path", F.col("length").cast("bigint").alias("length"), "content")
    return spread_objects(selected).mapInArrow(_decode_batches, DECODED)


def entities(decoded: DataFrame) -> DataFrame:
    """Entity rows of the snapshots that parsed."""
    return decoded.where(F.col("entity_index").isNotNull())


def trip_entities(decoded: DataFrame) -> DataFrame:
    """One nested row per entity carrying a trip update, stops in feed order.

    An entity without a trip update yields nothing and never takes another entity's stops.
    """
    return entities(decoded).where(F.col("has_trip_update")).select(
        "path",
        F.col("entity_id").alias("trip_id"),
        "recuperation_date",
        "stops",
    )


def entity_kinds(decoded: DataFrame) -> DataFrame:
    """Every entity of the snapshots that parsed, with whether it carries a trip update."""
    return entities(decoded).select("path", "entity_id", "has_trip_update")


def rejects(decoded: DataFrame) -> DataFrame:
    """Snapshots that do not parse as a ``FeedMessage``: path and stored length."""
    return decoded.where(~F.col("parsed")).select("path", "length")


def flatten_stops(nested: DataFrame) -> DataFrame:
    """One row per stop of each trip entity, with its 1-based position; empty lists give none."""
    exploded = nested.select(
        "path", "trip_id", "recuperation_date", F.posexplode("stops").alias("_pos", "_stop")
    )
    return exploded.select(
        "path",
        "trip_id",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        F.col("_stop.stop_id").alias("stop_id"),
        F.col("_stop.arrival.time").alias("arrival_time"),
        F.col("_stop.arrival.delay").alias("arrival_delay"),
        F.col("_stop.departure.time").alias("departure_time"),
        F.col("_stop.departure.delay").alias("departure_delay"),
        "recuperation_date",
    )


EVENT_COLUMNS = ("arrival_time", "arrival_delay", "departure_time", "departure_delay")


def default_missing_events(flat: DataFrame) -> DataFrame:
    """Absent events and unset times or delays read as 0."""
    return flat.select(
        *[default_missing_event(c).alias(c) if c in EVENT_COLUMNS else F.col(c) for c in flat.columns]
    )


def zero_times_to_null(flat: DataFrame) -> DataFrame:
    """Arrival and departure epochs of 0 become NULL; delays stay."""
    return flat.select(
        *[zero_time_to_null(c).alias(c) if c in ("arrival_time", "departure_time") else F.col(c) for c in flat.columns]
    )


def epochs_to_timestamps(flat: DataFrame) -> DataFrame:
    """Stop and header epochs as UTC wall-clock TIMESTAMP_NTZ values."""
    converted = ("arrival_time", "departure_time", "recuperation_date")
    return flat.select(*[epoch_to_timestamp(c).alias(c) if c in converted else F.col(c) for c in flat.columns])


def stop_updates_with_path(decoded: DataFrame) -> DataFrame:
    """Decoded snapshots as silver stop updates, with the snapshot path and its folder day."""
    flat = epochs_to_timestamps(zero_times_to_null(default_missing_events(flatten_stops(trip_entities(decoded)))))
    return flat.select(
        "path",
        "trip_id",
        F.coalesce("stop_id", F.lit("")).alias("stop_id"),
        "departure_time",
        "departure_delay",
        "arrival_time",
        "arrival_delay",
        "recuperation_date",
        path_date("path", SNAPSHOT_DAY_PATTERN).alias("date"),
    )


def typed_stop_updates(decoded: DataFrame) -> DataFrame:
    """The seven typed columns of the silver update table."""
    return stop_updates_with_path(decoded).select(
        "trip_id", "stop_id", "departure_time", "departure_delay", "arrival_time", "arrival_delay", "recuperation_date"
    )


def silver_stop_updates(decoded: DataFrame) -> DataFrame:
    """The silver update table rows: the seven typed columns and the folder day ``date``."""
    return stop_updates_with_path(decoded).drop("path")
