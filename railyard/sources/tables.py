"""Reading the stored tables, and choosing the rows that apply to a day.

Two rules recur in every job:

- The timetable in effect on day D is the load with the greatest ``feed_date`` not after D.
- A day's realtime rows are those of its latest snapshot (greatest ``recuperation_date`` of
  that ``date``), so that repeated or extra snapshots never double count.

Both are expressed as plain filters, scalar subqueries and joins so that Catalyst pushes the
day filters to the scan and prunes ``date`` partitions.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.columns import as_date

# Each of these tables stores one copy of a timetable file per load day.
TIMETABLE_TABLES = ("agencies", "routes", "trips", "stops", "stop_times", "calendar_dates", "transfers")

Day = dt.date | str


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (a file or a folder of files)."""
    path = f"{root.rstrip('/')}/{name}"
    return spark.read.parquet(path if path.endswith(".parquet") else f"{path}.parquet")


class TableSet:
    """The stored tables of one data root, read lazily by name.

    A table is looked up as ``<root>/<name>.parquet``. Nothing is read until a query runs;
    column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def in_effect(table: DataFrame, day: Day, load_column: str = "feed_date") -> DataFrame:
    """Rows of the latest load on or before ``day``; no rows when there is none.

    The load day is a scalar subquery, so the outer filter is a plain equality that Spark
    can push to the scan and use to prune partitions.
    """
    latest = table.where(F.col(load_column) <= as_date(day)).select(F.max(load_column)).scalar()
    return table.where(F.col(load_column) == latest)


def day_partition(updates: DataFrame, day: Day) -> DataFrame:
    """All stop-update rows of one day (every snapshot of it)."""
    return updates.where(F.col("date") == as_date(day))


def latest_snapshot_of_day(updates: DataFrame, day: Day) -> DataFrame:
    """Rows of the latest snapshot of ``day``; repeated rows within it stay."""
    rows = day_partition(updates, day)
    latest = rows.select(F.max("recuperation_date")).scalar()
    return rows.where(F.col("recuperation_date") == latest)


def snapshot_days(updates: DataFrame) -> DataFrame:
    """One row per ``date`` with the time of its latest snapshot.

    This is a partial-then-final aggregate, so a day holding most of the rows costs no more
    than any other; the result has one row per calendar day.
    """
    return updates.groupBy("date").agg(F.max("recuperation_date").alias("latest_recuperation_date"))


def latest_snapshots(updates: DataFrame) -> DataFrame:
    """Rows of the latest snapshot of every day.

    The per-day maxima are one row per calendar day, a bound that does not grow with the
    rows, so they are broadcast into a semi join instead of shuffling the updates by day.
    """
    days = snapshot_days(updates)
    keep = (updates["date"] == days["date"]) & (
        updates["recuperation_date"] == days["latest_recuperation_date"]
    )
    return updates.join(F.broadcast(days), keep, "left_semi")


def restrict_days(df: DataFrame, first: Day | None, last: Day | None, column: str = "date") -> DataFrame:
    """Rows whose ``column`` lies in [first, last]; an open end means no bound."""
    if first is not None:
        df = df.where(F.col(column) >= as_date(first))
    if last is not None:
        df = df.where(F.col(column) <= as_date(last))
    return df


def load_for_days(days: DataFrame, loads: DataFrame, day_column: str = "date",
                  load_column: str = "feed_date", keep_unloaded: bool = False) -> DataFrame:
    """Each row of ``days`` with the load in effect on its day, as ``load_column``.

    ``days`` and ``loads`` hold one row per calendar day at most, so the ordered window over
    their union runs on a table whose size is bounded by the calendar, not by the data.
    Days before the first load get no row, or a NULL load with ``keep_unloaded``.
    """
    others = [c for c in days.columns if c != day_column]
    d = days.distinct().select(F.col(day_column).alias("_day"), *others, F.lit(1).alias("_is_day"))
    lo = loads.select(F.col(load_column).alias("_day")).distinct().select("_day", F.col("_day").alias("_load"), F.lit(0).alias("_is_day"))
    # At equal days the load sorts first so that a load applies on its own day.
    w = Window.orderBy("_day", "_is_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mapped = d.unionByName(lo, allowMissingColumns=True).withColumn("_in_effect", F.last("_load", ignorenulls=True).over(w))
    found = F.lit(True) if keep_unloaded else F.col("_in_effect").isNotNull()
    return mapped.where((F.col("_is_day") == 1) & found).select(
        F.col("_day").alias(day_column), *others, F.col("_in_effect").alias(load_column)
    )


def latest_snapshots_with_load(updates: DataFrame, table: DataFrame, keep_unloaded: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows of each day's latest snapshot with the load of ``table`` in effect, and the day map.

    The map holds one row per calendar day: its latest snapshot and its load. It is broadcast
    here, and callers use it to choose the loads that they read.
    """
    days = load_for_days(snapshot_days(updates), table.select("feed_date"), keep_unloaded=keep_unloaded)
    chosen = days.withColumnRenamed("latest_recuperation_date", "recuperation_date")
    return updates.join(F.broadcast(chosen), ["date", "recuperation_date"]), days


def with_load_day(df: DataFrame, table: DataFrame, day_column: str = "date",
                  load_column: str = "feed_date", keep_unloaded: bool = False) -> DataFrame:
    """Add to each row of ``df`` the load of ``table`` in effect on its ``day_column``.

    The day-to-load map is one row per calendar day and is broadcast. Rows of days before
    the first load are dropped, as no timetable applies to them, unless ``keep_unloaded``
    keeps them with a NULL load.
    """
    mapping = load_for_days(df.select(day_column), table.select(load_column), day_column, load_column)
    return df.join(F.broadcast(mapping), day_column, "left" if keep_unloaded else "inner")


def used_loads(table: DataFrame, df_with_loads: DataFrame, load_column: str = "feed_date") -> DataFrame:
    """Rows of ``table`` whose load appears in ``df_with_loads`` (one row per load, broadcast)."""
    loads = df_with_loads.select(load_column).distinct()
    return table.join(F.broadcast(loads), load_column, "left_semi")
