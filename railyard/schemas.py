"""Fixed schemas and names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight GTFS files that a timetable load converts, in report order.
GTFS_TABLES = (
    "trips",
    "transfers",
    "stops",
    "stop_times",
    "routes",
    "feed_info",
    "calendar_dates",
    "agency",
)

# Local zone of the rail network; load days and snapshot days are named in it.
NETWORK_TIME_ZONE = "Europe/Paris"

# Pinned column types of the GTFS files. Columns not listed here are strings unless the
# type inference of the loaded members picks another type. Ids, names and clock times are
# always strings so that leading zeros and times past 24:00:00 survive.
GTFS_COLUMN_TYPES = {
    "agency": {
        "agency_id": "string",
        "agency_name": "string",
        "agency_url": "string",
        "agency_timezone": "string",
        "agency_lang": "string",
    },
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "bigint",
        "route_color": "string",
    },
    "trips": {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "bigint",
        "block_id": "string",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "location_type": "bigint",
        "parent_station": "string",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "bigint",
    },
    "calendar_dates": {
        "service_id": "string",
        "service_date": "bigint",
        "exception_type": "bigint",
    },
    "transfers": {
        "from_stop_id": "string",
        "to_stop_id": "string",
        "transfer_type": "bigint",
        "min_transfer_time": "bigint",
    },
    "feed_info": {
        "feed_publisher_name": "string",
        "feed_publisher_url": "string",
        "feed_lang": "string",
        "feed_start_date": "bigint",
        "feed_end_date": "bigint",
        "feed_version": "string",
    },
}

# Columns whose names mark them as ids, names or clock times in any GTFS file.
STRING_COLUMN_SUFFIXES = ("_id", "_name", "_time", "_url", "_desc", "_headsign", "_code")

STOP_EVENT = T.StructType(
    [T.StructField("time", T.LongType()), T.StructField("delay", T.LongType())]
)

STOP_TIME_UPDATE = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("departure", STOP_EVENT),
        T.StructField("arrival", STOP_EVENT),
    ]
)

# The silver stop-update table, without its date partition column.
TRIP_UPDATES = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("departure_delay", T.LongType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("arrival_delay", T.LongType()),
        T.StructField("recuperation_date", T.TimestampNTZType()),
    ]
)

TRIP_UPDATES_DATED = T.StructType(TRIP_UPDATES.fields + [T.StructField("date", T.DateType())])

FACT_TRAIN_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("trip_delay", T.LongType()),
        T.StructField("recuperation_date", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
)

TRAIN_DELAY = T.StructType(
    [T.StructField("route_id", T.StringType()), T.StructField("mean_delay", T.DoubleType())]
)

DIM_ROUTES = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("route_short_name", T.StringType()),
        T.StructField("route_long_name", T.StringType()),
        T.StructField("terminal_station_1", T.StringType()),
        T.StructField("terminal_station_2", T.StringType()),
    ]
)

DIM_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction_id", T.LongType()),
    ]
)

# Spark types of the type names used in GTFS_COLUMN_TYPES and by type inference.
SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}
