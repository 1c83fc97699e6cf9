"""Streaming jobs on inputs laid out by the test: exactly-once output across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from railyard.plans import gold, realtime
from railyard.sources.tables import TableSet
from railyard.streaming import jobs


def _write_snapshot_files(spark, sf_dir, target, paths=None):
    for row in TableSet(spark, sf_dir).rt_snapshots.select("path", "content").collect():
        if paths is not None and row.path not in paths:
            continue
        full = os.path.join(target, row.path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(bytes(row.content))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_restart_is_exactly_once(spark, small_root, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    paths = sorted(r.path for r in TableSet(spark, small_root).rt_snapshots.select("path").collect())
    _write_snapshot_files(spark, small_root, landing, set(paths[: len(paths) // 3]))
    jobs.start_incremental_trip_updates(spark, f"{landing}/bronze", landing, out, files_per_batch=2).awaitTermination()
    _write_snapshot_files(spark, small_root, landing, set(paths[len(paths) // 3: 2 * len(paths) // 3]))
    jobs.start_incremental_trip_updates(spark, f"{landing}/bronze", landing, out, files_per_batch=3).awaitTermination()
    # A restart with nothing new adds nothing.
    jobs.start_incremental_trip_updates(spark, f"{landing}/bronze", landing, out).awaitTermination()
    _write_snapshot_files(spark, small_root, landing, set(paths[2 * len(paths) // 3:]))
    jobs.start_incremental_trip_updates(spark, f"{landing}/bronze", landing, out, files_per_batch=1).awaitTermination()
    got = jobs.incremental_updates(spark, out)
    expected = realtime.stop_updates_with_path_of(spark, small_root)
    assert _rows(got) == _rows(expected)
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert len(rejects) == realtime.snapshot_rejects(spark, small_root).count()


def test_backlog_is_taken_up_by_size(spark, small_root, scratch, monkeypatch):
    """By default a batch takes as many snapshots as hold the batch size, not a number of files."""
    landing = os.path.join(scratch, "landing")
    _write_snapshot_files(spark, small_root, landing)
    snapshots = TableSet(spark, small_root).rt_snapshots
    total, files = snapshots.agg(F.sum(F.octet_length("content")), F.count(F.lit(1))).first()
    expected = _rows(realtime.stop_updates_with_path_of(spark, small_root))
    for size, fewest, most in ((total, 1, 1), (total // 4 + 1, 3, 8)):
        monkeypatch.setattr(jobs, "BATCH_BYTES", size)
        out = os.path.join(scratch, f"out-{size}")
        jobs.start_incremental_trip_updates(spark, f"{landing}/bronze", landing, out).awaitTermination()
        batches = [name for name in os.listdir(f"{out}/rejects") if name.startswith("batch_id=")]
        assert fewest <= len(batches) <= most < files
        assert _rows(jobs.incremental_updates(spark, out)) == expected


def test_streaming_train_delay_equals_batch(spark, medium_root, scratch):
    landing = os.path.join(scratch, "landing")
    updates = TableSet(spark, medium_root).stop_updates
    # Arrival order: the latest snapshots first, so later-arriving older ones must not win.
    updates.orderBy(F.desc("recuperation_date")).repartitionByRange(8, F.desc("recuperation_date")).write.parquet(landing)
    stream = jobs.update_stream(spark, landing, files_per_batch=3)
    jobs.start_streaming_train_delay(spark, stream, TableSet(spark, medium_root).trips, f"{scratch}/out").awaitTermination()
    got = jobs.streaming_train_delay_result(spark, f"{scratch}/out")
    assert _rows(got.select("date", "route_id", F.round("mean_delay", 6))) == _rows(
        gold.daily_route_delay(spark, medium_root).select("date", "route_id", F.round("mean_delay", 6)))


def test_hourly_stream_counts_late_rows(spark, medium_root, scratch):
    landing = os.path.join(scratch, "landing")
    updates = TableSet(spark, medium_root).stop_updates
    updates.repartitionByRange(6, F.desc("arrival_time")).write.parquet(landing)
    stream = jobs.update_stream(spark, landing, files_per_batch=1)
    jobs.start_hourly_delay_stream(spark, stream, f"{scratch}/out").awaitTermination()
    got = jobs.hourly_delay_result(spark, f"{scratch}/out")
    expected = updates.where(F.col("arrival_time").isNotNull()).groupBy(
        F.date_trunc("hour", "arrival_time").alias("w")).agg(F.count(F.lit(1)), F.avg("arrival_delay"))
    assert _rows(got.select("window_start", "updates", F.round("mean_arrival_delay", 6))) == _rows(
        expected.select(F.col("w").cast("timestamp_ntz"), "count(1)", F.round("avg(arrival_delay)", 6)))


def test_streaming_train_delay_survives_restart(spark, small_root, scratch):
    updates = TableSet(spark, small_root).stop_updates
    landing = os.path.join(scratch, "landing")
    out = f"{scratch}/out"
    trips = TableSet(spark, small_root).trips
    early = updates.where(F.hour("recuperation_date") < 12)
    late = updates.where(F.hour("recuperation_date") >= 12)
    early.repartition(4).write.parquet(os.path.join(landing, "wave1"))
    jobs.start_streaming_train_delay(spark, jobs.update_stream(spark, f"{landing}/*", 1), trips, out).awaitTermination()
    late.repartition(4).write.parquet(os.path.join(landing, "wave2"))
    # Afternoon and late-evening snapshots of days that already have results arrive after the restart.
    jobs.start_streaming_train_delay(spark, jobs.update_stream(spark, f"{landing}/*", 2), trips, out).awaitTermination()
    got = jobs.streaming_train_delay_result(spark, out)
    assert _rows(got.select("date", "route_id", F.round("mean_delay", 6))) == _rows(
        gold.daily_route_delay(spark, small_root).select("date", "route_id", F.round("mean_delay", 6)))


def test_late_trip_alerts_survive_restarts_and_late_snapshots(spark, scratch):
    """One trip gets later, one is first reported late by a snapshot that arrives last."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    day = dt.date(2026, 8, 4)

    def at(hour: int) -> dt.datetime:
        return dt.datetime(2026, 8, 4, hour)

    def arrive(*rows) -> list[tuple]:
        """Rows of (trip, arrival delay, departure delay, snapshot) land; the restarted job reads them."""
        given = [(t, "S", None, at(9), d, a, s, day) for t, a, d, s in rows]
        columns = "trip_id string, stop_id string, departure_time timestamp_ntz, arrival_time timestamp_ntz, departure_delay long, arrival_delay long, recuperation_date timestamp_ntz, date date"
        spark.createDataFrame(given, columns).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_late_trip_alerts(spark, jobs.update_stream(spark, landing), out).awaitTermination()
        return sorted((r.trip_id, r.first_reported, r.delay) for r in jobs.late_trip_alerts_result(spark, out).collect())

    late = ("late", 901, 0, at(8))
    assert arrive(late, late, ("late", 0, 1000, at(8)), ("fine", 900, 900, at(8))) == [("late", at(8), 1000)]
    assert arrive(("late", 5000, 0, at(9)), ("other", 2000, 0, at(9))) == [("late", at(8), 1000), ("other", at(9), 2000)]
    assert arrive(("other", 950, 0, at(7)), ("late", 0, 0, at(10))) == [("late", at(8), 1000), ("other", at(7), 950)]
    assert len(jobs.late_trip_alerts_result(spark, out).collect()) == 2
