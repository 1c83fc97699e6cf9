"""Timetable archives (GTFS zips of comma-separated files) to member files, records and tables.

Zip and CSV decoding run on the executors in ``mapInArrow``; one task handles whole
archives, since a compressed stream does not split. Members are read as streams: each is
first read through to check it, then again for its records, which leave the worker in Arrow
batches, each with its member's header. Record 0 is the header itself. Everything after that
(binding cells to columns by header name, type inference, typing) is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.columns import path_date, table_name_from_path
from railyard.schemas import GTFS_COLUMN_TYPES, GTFS_TABLES

# Load day of an archive: the folder right above the file, raw/YYYY-MM-DD/<feed>_gtfs.zip.
ARCHIVE_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})/[^/]*$"

# Records of each member that decide its column types.
INFERENCE_SAMPLE_RECORDS = 10_000

# Rows, and bytes of member content, per Arrow batch leaving a Python worker.
BATCH_ROWS = 8192
BATCH_BYTES = 32 * 1024 * 1024

# Largest cell, in characters, that the CSV reader accepts.
MAX_CELL_CHARS = 64 * 1024 * 1024

# Bytes read from a member at a time, and the most that one row of a landed member holds.
READ_BYTES = 1024 * 1024
PIECE_BYTES = 64 * 1024 * 1024

UNPACKED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("opened", T.BooleanType()),
        T.StructField("member", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("piece", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# Patterns deciding an inferred type, tried in this order; anything else is a string.
BOOLEAN_CELL = r"\A(true|false)\z"
INTEGER_CELL = r"\A-?[0-9]+\z"
DECIMAL_CELL = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def member_table_name(member: str) -> str:
    """The table a member belongs to: last path segment without one final '.txt'."""
    name = member.rsplit("/", 1)[-1]
    return name[: -len(".txt")] if name.endswith(".txt") else name


def _open_archive(content: bytes):
    """An open zip, or None if its directory cannot be read."""
    import io
    import zipfile

    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, EOFError, OSError, ValueError, NotImplementedError):
        return None


def _intact_length(archive, info) -> int | None:
    """A member's uncompressed length, or None if its bytes are damaged."""
    import zipfile
    import zlib

    length = 0
    try:
        with archive.open(info) as stream:
            while chunk := stream.read(READ_BYTES):
                length += len(chunk)
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError):
        return None
    return length


def _member_rows(archive, info, piece_bytes: int | None):
    """A member's bytes as rows of at most ``piece_bytes`` each; an empty member gives one row."""
    with archive.open(info) as stream:
        content, piece = stream.read(piece_bytes), 0
        while content or piece == 0:
            yield {"piece": piece, "content": content}
            content, piece = stream.read(piece_bytes), piece + 1


def _record_rows(archive, info, table: str):
    """A member's CSV records, each with the member's header."""
    import csv
    import io

    csv.field_size_limit(MAX_CELL_CHARS)
    with archive.open(info) as stream:
        text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="")
        header, number = None, 0
        for cells in csv.reader(text, quoting=csv.QUOTE_NOTNULL):
            if cells:
                header = header or cells
                yield {"table_name": table, "record_no": number, "cells": cells, "header": header}
                number += 1


def _archive_rows(path: str, content: bytes, tables: frozenset, land: bool, piece_bytes: int | None):
    """A status row, then each member's bytes (if ``land``) and the records of ``tables``."""
    archive = _open_archive(content)
    yield {"path": path, "opened": archive is not None}
    for info in archive.infolist() if archive else ():
        table = member_table_name(info.filename)
        if info.filename.endswith("/") or not (land or table in tables):
            continue
        length = _intact_length(archive, info)
        common = {"path": path, "opened": length is not None, "member": info.filename, "length": length}
        if length is None:
            yield common
            continue
        if land:
            for row in _member_rows(archive, info, piece_bytes):
                yield common | row
        if table in tables:
            for row in _record_rows(archive, info, table):
                yield common | row


def _unpack(tables, land: bool, piece_bytes: int | None = None):
    wanted = frozenset(tables)

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(UNPACKED)
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                for row in _archive_rows(path, content.as_py(), wanted, land, piece_bytes):
                    rows.append(row)
                    size += len(row.get("content") or b"")
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _ship(df: DataFrame) -> DataFrame:
    """Register the decoders for shipping and spread a small input over the cluster."""
    from railyard.sources.workers import ship_package, spread_objects

    ship_package(df.sparkSession)
    return spread_objects(df.select("path", "content"))


def unzip_archives(archives: DataFrame) -> DataFrame:
    """Status rows (one per archive) and member rows (one per file, directories skipped)."""
    return _ship(archives).mapInArrow(_unpack((), land=True), UNPACKED)


def unpack_archives(archives: DataFrame, tables=GTFS_TABLES) -> DataFrame:
    """What ``unzip_archives`` and ``parse_records`` give, from one pass over the archives.

    A member of over ``PIECE_BYTES`` is spread over several rows, numbered by ``piece``.
    """
    return _ship(archives).mapInArrow(_unpack(tables, land=True, piece_bytes=PIECE_BYTES), UNPACKED)


def members(unzipped: DataFrame) -> DataFrame:
    """Member files of the archives that open: path, member, uncompressed length and bytes."""
    return member_pieces(unzipped).drop("piece")


def member_pieces(unpacked: DataFrame) -> DataFrame:
    """Member files in pieces: path, member, length of the whole member, number and bytes of the piece."""
    return unpacked.where(F.col("opened") & F.col("piece").isNotNull()).select(
        "path", "member", "length", "piece", "content"
    )


def unreadable_archives(unzipped_or_records: DataFrame) -> DataFrame:
    """Archives that do not open as a zip (``member`` NULL), and single damaged members."""
    return unzipped_or_records.where(~F.col("opened")).select("path", "member")


def member_tables(member_rows: DataFrame) -> DataFrame:
    """Each member with its table name and whether that table is one of the eight loaded."""
    name = table_name_from_path("member")
    return member_rows.select(
        "path", "member", name.alias("table_name"), name.isin(*GTFS_TABLES).alias("kept")
    )


def parse_records(archives: DataFrame, tables=GTFS_TABLES) -> DataFrame:
    """CSV records of the members of ``tables`` in every archive; record 0 is the header.

    Also one status row per archive (``record_no`` NULL) telling whether it opened.
    """
    return _ship(archives).mapInArrow(_unpack(tables, land=False), UNPACKED)


def data_records(records: DataFrame) -> DataFrame:
    """Data records of the members with their header (the header record itself left out)."""
    return records.where(F.col("record_no") > 0)


def headers(records: DataFrame) -> DataFrame:
    """One row per member: its header cells."""
    return records.where(F.col("record_no") == 0).select(
        "path", "member", "table_name", "header"
    )


def cell(name: str) -> F.Column:
    """The cell of column ``name`` by header position; NULL if the header lacks it."""
    return F.get(F.col("cells"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)


def typed_cell(value: F.Column, type_name: str) -> F.Column:
    """A text cell as ``type_name``; a cell that does not fit the type becomes NULL."""
    if type_name == "bigint":
        return F.when(value.rlike(INTEGER_CELL), value.try_cast("bigint"))
    if type_name == "double":
        return F.when(value.rlike(DECIMAL_CELL), value.try_cast("double"))
    if type_name == "boolean":
        return F.when(value.isin("true", "false"), value == "true")
    return value


def infer_types(records: DataFrame, sample: int = INFERENCE_SAMPLE_RECORDS) -> DataFrame:
    """Inferred type of every header column of every member, from its first ``sample`` records.

    The non-empty cells of a column are tested against the boolean, integer and decimal
    patterns in one aggregate per (member, column); a column without such cells is a string.
    """
    head = headers(records).select("path", "member", F.posexplode("header").alias("position", "column_name"))
    cells = (
        records.where((F.col("record_no") >= 1) & (F.col("record_no") <= sample))
        .select("path", "member", F.posexplode("cells").alias("position", "value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
    )
    stats = cells.groupBy("path", "member", "position").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.col("value").rlike(BOOLEAN_CELL)).alias("_not_bool"),
        F.count_if(~F.col("value").rlike(INTEGER_CELL)).alias("_not_int"),
        F.count_if(~F.col("value").rlike(DECIMAL_CELL)).alias("_not_dec"),
    )
    joined = head.join(stats, ["path", "member", "position"], "left")
    inferred = (
        F.when(F.col("_n").isNull(), "string")
        .when(F.col("_not_bool") == 0, "boolean")
        .when(F.col("_not_int") == 0, "bigint")
        .when(F.col("_not_dec") == 0, "double")
        .otherwise("string")
    )
    return joined.select("path", "member", "column_name", inferred.alias("inferred_type"))


def header_layouts(records: DataFrame) -> DataFrame:
    """Column layouts per table: archives carrying each header and their first and last load day."""
    return (
        headers(records)
        .select(
            "table_name",
            F.array_join("header", ",", "").alias("header"),
            "path",
            path_date("path", ARCHIVE_DAY_PATTERN).alias("load_date"),
        )
        .groupBy("table_name", "header")
        .agg(
            F.countDistinct("path").alias("archives"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def table_columns(table: str, header_names, renames: dict[str, str] | None = None) -> list[tuple[str, str]]:
    """Columns of a silver table: pinned GTFS columns first, then extra header columns.

    Extra columns are strings, so that all load days can be read together whatever their
    cells look like. ``renames`` maps file columns to stored names.
    """
    renames = renames or {}
    pinned = GTFS_COLUMN_TYPES.get(table, {})
    extra = {renames.get(n, n) for n in header_names if n} - set(pinned)
    return [*pinned.items(), *((name, "string") for name in sorted(extra))]


def typed_table(bound: DataFrame, columns: list[tuple[str, str]], renames: dict[str, str] | None = None,
                *labels: F.Column) -> DataFrame:
    """Records with headers as a typed table: ``labels``, ``load_date`` and one column per entry.

    ``renames`` maps a file column to its stored name, as calendar_dates' ``date`` is
    stored as ``service_date`` to keep it apart from the partition column.
    """
    renames = renames or {}
    source_of = {stored: source for source, stored in renames.items()}
    selected = []
    for name, kind in columns:
        source = source_of.get(name, name)
        selected.append(typed_cell(cell(source), kind).alias(name))
    return bound.select(*labels, path_date("path", ARCHIVE_DAY_PATTERN).alias("load_date"), *selected)
