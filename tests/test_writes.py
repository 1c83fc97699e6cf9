"""Dated writes: few files per day, and days without rows emptied."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from railyard.sinks.writes import replace_partitions

DAYS = [dt.date(2026, 8, d) for d in range(1, 6)]


def _rows(spark, days):
    """400 rows on each day, every day spread over 16 partitions."""
    dates = F.array(*[F.lit(d) for d in days])
    return spark.range(0, 400 * len(days), 1, 16).select("id", F.get(dates, (F.col("id") % len(days)).cast("int")).alias("date"))


def _files(path: str, day: dt.date) -> list[str]:
    return [f for f in os.listdir(f"{path}/date={day}") if f.endswith(".parquet")]


def test_rows_of_a_day_share_a_file(spark, scratch):
    written = replace_partitions(_rows(spark, DAYS), scratch, days=DAYS)
    assert written == {"rows": 2000, "days": [str(d) for d in DAYS]}
    assert [len(_files(scratch, d)) for d in DAYS] == [1] * len(DAYS)


def test_requested_day_without_rows_is_emptied_and_others_stay(spark, scratch):
    replace_partitions(_rows(spark, DAYS[:3]), scratch, days=DAYS[:3])
    replace_partitions(_rows(spark, DAYS[1:2]), scratch, days=DAYS[:2])
    counts = {r.date: r["count"] for r in spark.read.parquet(scratch).groupBy("date").count().collect()}
    assert counts == {DAYS[1]: 400, DAYS[2]: 400}


def test_table_without_rows_can_be_read(spark, scratch):
    assert replace_partitions(_rows(spark, DAYS).where("false"), scratch, days=DAYS) == {"rows": 0, "days": []}
    stored = spark.read.parquet(scratch)
    assert stored.columns == ["id", "date"] and stored.count() == 0
