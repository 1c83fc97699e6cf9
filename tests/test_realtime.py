"""Decoding of realtime snapshots: fixed bytes, an encode-decode round trip and the stored feeds."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from railyard.operators import realtime as rt
from railyard.plans import realtime as jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

# A snapshot encoded by hand, independently of the protobuf runtime, for the test: header
# time 1785830400; an entity A1 with an unknown alert-like field and no trip update; entity
# E1 (trip descriptor T9) with three stops: S1 arriving at 1785834000 with delay 60, no stop
# id with only a departure delay of -30, and S3 with an arrival delay 15 but no time; entity
# E3 with a trip update and no stops; and an unknown top-level field 99.
FIXED_SNAPSHOT = bytes.fromhex(
    "0a0b0a03322e301880b8c6d30612080a0241312a020a0012350a0245311a2f0a040a025439120e1208083c1090"
    "d4c6d30622025331120d1a0b08e2ffffffffffffffff011208220253331202080f120c0a0245331a060a040a02"
    "54339a060378797a"
)
# Header only, without a timestamp.
HEADER_ONLY = bytes.fromhex("0a050a03322e30")
# The first 40 bytes of the snapshot above: cut short on purpose, so it does not parse.
TRUNCATED = FIXED_SNAPSHOT[:40]


def _snapshots(spark, items):
    rows = [Row(path=p, fetched_at=dt.datetime(2026, 8, 4, 7, 30), length=len(c), content=bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows)


def test_fixed_bytes(spark):
    snaps = _snapshots(
        spark,
        [
            ("bronze/continue/date=2026-08-04/a.pb", FIXED_SNAPSHOT),
            ("bronze/continue/date=2026-08-04/b.pb", HEADER_ONLY),
            ("bronze/continue/date=2026-08-04/c.pb", TRUNCATED),
        ],
    )
    decoded = rt.decode_snapshots(snaps)
    assert [tuple(r) for r in rt.rejects(decoded).collect()] == [("bronze/continue/date=2026-08-04/c.pb", 40)]
    kinds = sorted(tuple(r) for r in rt.entity_kinds(decoded).collect())
    assert kinds == [
        ("bronze/continue/date=2026-08-04/a.pb", "A1", False),
        ("bronze/continue/date=2026-08-04/a.pb", "E1", True),
        ("bronze/continue/date=2026-08-04/a.pb", "E3", True),
    ]
    nested = {r.trip_id: r for r in rt.trip_entities(decoded).collect()}
    assert nested["E3"].stops == []
    e1 = nested["E1"]
    assert e1.recuperation_date == 1785830400
    assert [s.stop_id for s in e1.stops] == ["S1", "", "S3"]
    assert e1.stops[0].arrival.time == 1785834000 and e1.stops[0].arrival.delay == 60
    assert e1.stops[0].departure is None
    assert e1.stops[1].arrival is None and e1.stops[1].departure.delay == -30
    assert e1.stops[1].departure.time is None
    assert e1.stops[2].arrival.time is None and e1.stops[2].arrival.delay == 15

    flat = sorted(tuple(r) for r in rt.silver_stop_updates(decoded).collect())
    day = dt.date(2026, 8, 4)
    assert flat == [
        ("E1", "", None, -30, None, 0, dt.datetime(2026, 8, 4, 8, 0), day),
        ("E1", "S1", None, 0, dt.datetime(2026, 8, 4, 9, 0), 60, dt.datetime(2026, 8, 4, 8, 0), day),
        ("E1", "S3", None, 0, None, 15, dt.datetime(2026, 8, 4, 8, 0), day),
    ]


def test_header_without_time_reads_as_epoch(spark):
    cls = rt.feed_message_class()
    msg = cls()
    msg.ParseFromString(FIXED_SNAPSHOT)
    msg.header.ClearField("timestamp")
    snaps = _snapshots(spark, [("bronze/continue/date=2026-08-04/h.pb", msg.SerializeToString())])
    rows = rt.silver_stop_updates(rt.decode_snapshots(snaps)).collect()
    assert {r.recuperation_date for r in rows} == {dt.datetime(1970, 1, 1)}


def _encode(entities, header_time):
    cls = rt.feed_message_class()
    msg = cls()
    msg.header.gtfs_realtime_version = "2.0"
    if header_time is not None:
        msg.header.timestamp = header_time
    for eid, stops in entities:
        e = msg.entity.add()
        e.id = eid
        if stops is None:
            continue
        e.trip_update.trip.trip_id = "descriptor-" + eid
        e.trip_update.SetInParent()
        for stop_id, arr, dep in stops:
            u = e.trip_update.stop_time_update.add()
            if stop_id is not None:
                u.stop_id = stop_id
            for name, ev in (("arrival", arr), ("departure", dep)):
                if ev is None:
                    continue
                target = getattr(u, name)
                target.SetInParent()
                t, d = ev
                if t is not None:
                    target.time = t
                if d is not None:
                    target.delay = d
    return msg.SerializeToString()


def test_round_trip_random(spark):
    rng = random.Random(7)
    items, expected = [], []
    for k in range(6):
        header_time = None if k == 0 else 1785830400 + 3600 * k
        entities = []
        for j in range(rng.randint(0, 5)):
            eid = f"VJ:{k}:{j}"
            if rng.random() < 0.2:
                entities.append((eid, None))
                continue
            stops = []
            for _ in range(rng.randint(0, 4)):
                def ev():
                    if rng.random() < 0.25:
                        return None
                    t = None if rng.random() < 0.2 else 1785830400 + rng.randint(0, 90000)
                    d = None if rng.random() < 0.2 else rng.randint(-900, 7200)
                    return (t, d)
                stops.append((None if rng.random() < 0.1 else f"SP:{rng.randint(0, 9)}", ev(), ev()))
            entities.append((eid, stops))
        day = f"2026-08-{4 + k:02d}"
        items.append((f"bronze/continue/date={day}/s{k}.pb", _encode(entities, header_time)))
        rec = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=header_time or 0)
        for eid, stops in entities:
            for stop_id, arr, dep in stops or []:
                def t(ev):
                    return None if ev is None or not ev[0] else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ev[0])
                def d(ev):
                    return 0 if ev is None or ev[1] is None else ev[1]
                expected.append((eid, stop_id or "", t(dep), d(dep), t(arr), d(arr), rec, dt.date.fromisoformat(day)))
    got = rt.silver_stop_updates(rt.decode_snapshots(_snapshots(spark, items))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_stored_snapshots(spark, medium_root):
    decoded = rt.decode_snapshots(spark.read.parquet(f"{medium_root}/rt_snapshots.parquet")).cache()
    rejects = rt.rejects(decoded).collect()
    assert rejects and all(r.length > 0 for r in rejects)
    # Every parsed snapshot has a status row; entities never inherit stops.
    nested = rt.trip_entities(decoded)
    assert nested.where(F.col("stops").isNull()).count() == 0
    flat = rt.silver_stop_updates(decoded)
    assert flat.columns == [f.name for f in jobs.schemas.TRIP_UPDATES_DATED.fields]
    assert flat.where(F.col("date").isNull()).count() == 0
    decoded.unpersist()


def test_time_zone_has_no_effect(spark, small_root):
    before = sorted(map(tuple, jobs.typed_stop_updates(spark, small_root).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, jobs.typed_stop_updates(spark, small_root).collect()), key=repr)
        dates_la = sorted(map(tuple, jobs.partition_date(spark, small_root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert dates_la == sorted(map(tuple, jobs.partition_date(spark, small_root).collect()))


def test_partition_date_matches_sql(spark, medium_root):
    assert_same_rows(jobs.partition_date(spark, medium_root), medium_root, jobs.PARTITION_DATE_SQL)


def test_partition_date_crosses_midnight(spark):
    rows = [Row(fetched_at=dt.datetime(2026, 8, 4, 22, 30, tzinfo=dt.timezone.utc))]
    from railyard.functions.columns import local_date

    got = spark.createDataFrame(rows).select(local_date("fetched_at").alias("d")).first().d
    assert got == dt.date(2026, 8, 5)


def test_write_silver_updates_replaces_day(spark, small_root, scratch):
    root = scratch
    full = jobs.ingest_trip_updates(spark, small_root, out_root=root)
    days = {r.date for r in full.select("date").distinct().collect()}
    day = max(days)
    before_other = full.where(F.col("date") != day).count()
    before_day = full.where(F.col("date") == day).count()
    total = full.count()
    again = jobs.write_silver_updates(spark, small_root, day=day, out_root=root)
    assert again.count() == before_day
    assert jobs.silver_updates(spark, root).where(F.col("date") != day).count() == before_other
    assert jobs.typed_stop_updates(spark, small_root).count() == total


def test_rerun_with_no_parsable_snapshot_empties_day(spark, scratch):
    day_path = "bronze/continue/date=2026-08-04/"
    good = _snapshots(spark, [(day_path + "a.pb", FIXED_SNAPSHOT)])
    bad = _snapshots(spark, [(day_path + "a.pb", TRUNCATED)])
    jobs.run_trip_update_ingest(good, scratch, days=["2026-08-04"])
    assert jobs.silver_updates(spark, scratch).count() == 3
    jobs.run_trip_update_ingest(bad, scratch, days=["2026-08-04"])
    assert jobs.silver_updates(spark, scratch).count() == 0
    rejects = spark.read.parquet(f"{scratch}/silver/trip_update_rejects").collect()
    assert [r.path for r in rejects] == [day_path + "a.pb"]


def test_land_raw_feeds(spark, small_root, scratch):
    bronze = jobs.land_raw_feeds(spark, small_root, out_root=scratch)
    snaps = spark.read.parquet(f"{data_root('sf0.001')}/rt_snapshots.parquet")
    archives = spark.read.parquet(f"{small_root}/timetable_archives.parquet")
    assert bronze.count() == snaps.count() + archives.count()
    same = bronze.where("feed = 'realtime'").select("name", "content").exceptAll(
        snaps.select(F.substring_index("path", "/", -1).alias("name"), "content")
    )
    assert same.count() == 0
    days = {(r.name, r.date) for r in bronze.select("name", "date").collect()}
    expected = {(p.rsplit("/", 1)[-1], d) for p, d in map(tuple, jobs.partition_date(spark, small_root).collect())}
    assert days == expected
    assert bronze.where(F.col("length") != F.octet_length("content")).count() == 0


def test_decode_writes_rejects(spark, medium_root, scratch):
    nested = jobs.decode_with_rejects(spark, medium_root, out_root=scratch)
    assert nested.count() == jobs.decode_trip_updates(spark, medium_root).count()
    rejects = spark.read.parquet(f"{scratch}/silver/trip_update_rejects")
    assert rejects.count() == jobs.snapshot_rejects(spark, medium_root).count() > 0


def test_decoded_batches_are_bounded_by_their_stops():
    """Trains with many stops fill a batch sooner than trains with few."""
    import pyarrow as pa

    message = rt.feed_message_class()()
    message.header.gtfs_realtime_version = "2.0"
    for i in range(20):
        entity = message.entity.add(id=f"t{i}")
        for j in range(3000):
            entity.trip_update.stop_time_update.add(stop_id=f"s{j}")
    snapshot = pa.RecordBatch.from_pydict({"path": ["a"], "length": [1], "content": [message.SerializeToString()]})
    stops = [sum(len(row["stops"] or ()) for row in batch.to_pylist()) for batch in rt._decode_batches([snapshot])]
    assert sum(stops) == 60_000 and max(stops) < rt.DECODE_BATCH_ROWS + 3000


def test_stops_are_decoded_by_column():
    """No object is made per stop; unset events, times and delays stay apart from zeros."""
    import pyarrow as pa

    message = rt.feed_message_class()()
    message.header.gtfs_realtime_version = "2.0"
    message.entity.add(id="alert")
    message.entity.add(id="empty").trip_update.SetInParent()
    stops = message.entity.add(id="trip").trip_update.stop_time_update
    stops.add(stop_id="a").arrival.delay = 0
    stops.add(stop_id="b").departure.time = 7
    *_, trip = rt.decode_snapshot("p", 1, message.SerializeToString())
    assert not isinstance(trip, dict) and [stop.stop_id for stop in trip[-1]] == ["a", "b"]
    snapshot = pa.RecordBatch.from_pydict({"path": ["p"], "length": [1], "content": [message.SerializeToString()]})
    (batch,) = rt._decode_batches([snapshot])
    assert batch.column("stops").to_pylist() == [None, None, [], [
        {"stop_id": "a", "departure": None, "arrival": {"time": None, "delay": 0}},
        {"stop_id": "b", "departure": {"time": 7, "delay": None}, "arrival": None},
    ]]


def test_strict_mode_names_corrupt_snapshot(spark, scratch):
    import pytest

    bad = _snapshots(spark, [("bronze/continue/date=2026-08-04/cut.pb", TRUNCATED)])
    with pytest.raises(jobs.CorruptSnapshots, match="cut.pb"):
        jobs.run_trip_update_ingest(bad, scratch, days=["2026-08-04"], strict=True)
    import os

    assert not os.path.exists(f"{scratch}/silver/trip_updates")


def test_write_silver_updates_twice_keeps_one_copy(spark, small_root, scratch):
    first = jobs.write_silver_updates(spark, small_root, out_root=scratch).count()
    second = jobs.write_silver_updates(spark, small_root, out_root=scratch).count()
    assert first == second > 0


def test_day_with_only_an_empty_feed_is_an_empty_typed_partition(spark, scratch):
    import os

    snaps = _snapshots(spark, [("bronze/continue/date=2026-08-04/e.pb", HEADER_ONLY),
                               ("bronze/continue/date=2026-08-05/a.pb", FIXED_SNAPSHOT)])
    jobs.run_trip_update_ingest(snaps, scratch)
    assert os.path.isdir(f"{scratch}/silver/trip_updates/date=2026-08-04")
    table = jobs.silver_updates(spark, scratch)
    assert table.where("date = '2026-08-04'").count() == 0
    assert table.where("date = '2026-08-05'").count() == 3
    assert table.schema == jobs.schemas.TRIP_UPDATES_DATED


def test_each_decode_step_on_fixed_bytes(spark, scratch):
    path = "bronze/continue/date=2026-08-04/a.pb"
    _snapshots(spark, [(path, FIXED_SNAPSHOT), ("bronze/continue/date=2026-08-04/b.pb", TRUNCATED)]).write.parquet(
        f"{scratch}/rt_snapshots.parquet")
    flat = sorted(tuple(r) for r in jobs.flatten_stop_updates(spark, scratch).collect())
    assert flat == [
        (path, "E1", 1, "S1", 1785834000, 60, None, None),
        (path, "E1", 2, "", None, None, None, -30),
        (path, "E1", 3, "S3", None, 15, None, None),
    ]
    defaults = sorted(tuple(r) for r in jobs.default_missing_events(spark, scratch).collect())
    assert defaults == [
        (path, "E1", 1, "S1", 1785834000, 60, 0, 0),
        (path, "E1", 2, "", 0, 0, 0, -30),
        (path, "E1", 3, "S3", 0, 15, 0, 0),
    ]
    nulled = sorted(tuple(r) for r in jobs.zero_time_to_null(spark, scratch).collect())
    assert nulled == [
        (path, "E1", 1, "S1", 1785834000, 60, None, 0),
        (path, "E1", 2, "", None, 0, None, -30),
        (path, "E1", 3, "S3", None, 15, None, 0),
    ]
    stamped = sorted(tuple(r) for r in jobs.epoch_to_timestamp(spark, scratch).collect())
    header = dt.datetime(2026, 8, 4, 8, 0)
    assert stamped == [
        (path, "E1", 1, dt.datetime(2026, 8, 4, 9, 0), None, header),
        (path, "E1", 2, None, None, header),
        (path, "E1", 3, None, None, header),
    ]
    kinds = sorted(tuple(r) for r in jobs.filter_trip_entities(spark, scratch).collect())
    assert kinds == [(path, "A1", False), (path, "E1", True), (path, "E3", True)]
    assert [tuple(r) for r in jobs.snapshot_rejects(spark, scratch).collect()] == [
        ("bronze/continue/date=2026-08-04/b.pb", 40)]
