"""Writes that replace exactly what a run produces.

- Gold tables (dimensions, ``train_delay``) are replaced whole.
- Dated tables (silver timetables and updates, the fact, bronze objects) are partitioned by
  day, and a run replaces only the days it writes: dynamic partition overwrite for the days
  that have rows, and an empty overwrite of each requested day that has none but held some
  before, so that a rerun with no rows leaves that day empty instead of stale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str = "date",
                       days: Iterable[dt.date] | None = None, group: bool = True, keep_days: bool = False) -> dict:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    ``days`` lists partitions that must be replaced even if ``df`` has no row for them. The
    written days and the row count are gathered while writing (one pass), so no second job
    runs over ``df``. Returns ``{"rows": n, "days": [...]}``. With ``keep_days``, each of
    ``days`` without rows gets an empty partition, which shows that it was loaded.

    Rows of several days are brought together by day first, so that a day's files are few;
    adaptive execution splits a day that is too large for one task. ``group=False`` leaves
    rows where they are, for large objects that cost more to move than their files do.
    """
    wanted = None if days is None else {str(d) for d in days}
    if group and (wanted is None or len(wanted) > 1):
        df = df.hint("rebalance", F.col(column))
    observation = Observation("written")
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.col(column).cast("string")).alias("days"),
    )
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    metrics = observation.get
    written = set(metrics.get("days") or [])
    _clear_days(df, path, column, sorted((wanted or set()) - written), keep_schema=not written, keep_days=keep_days)
    return {"rows": int(metrics.get("rows") or 0), "days": sorted(written)}


def _clear_days(df: DataFrame, path: str, column: str, days: list[str], keep_schema: bool, keep_days: bool) -> None:
    """Empty those of ``days`` that still hold rows of an earlier run.

    With ``keep_schema`` at least one day gets an empty file, so that a table without any
    rows can be read without naming its columns. With ``keep_days`` all of them do.
    """
    if not days:
        return
    spark = df.sparkSession
    stored = spark.read.schema(T.StructType([df.schema[column]])).parquet(path)
    held = stored.where(F.col(column).cast("string").isin(days)).select(F.col(column).cast("string").alias("day"))
    stale = days if keep_days else [r.day for r in held.distinct().collect()]
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != column])
    for day in sorted(stale) or days[:keep_schema]:
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def read_partitioned(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table with its fixed schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)
