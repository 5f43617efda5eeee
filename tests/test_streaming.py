"""Ride streams: restarts between batches, lateness rule, and agreement with batch SQL."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelake.sources.tables import table_path
from ridelake.streaming import rides, rides_sql
from tests import avro_records
from tests.oracle import assert_same_rows, duckdb_rows, normalised

UTC = dt.timezone.utc


def split_log(source_dir: str, folder: str, pieces: int) -> list[str]:
    """Write the message log as ``pieces`` files, each holding later offsets than the one before."""
    table = pq.read_table(table_path(source_dir, "ride_messages"))
    offsets = table.column("offset").to_pylist()
    top = max(offsets) + 1
    paths = []
    for k in range(pieces):
        lo, hi = top * k // pieces, top * (k + 1) // pieces
        mask = pa.array([lo <= o < hi for o in offsets])
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        paths.append(path)
        pq.write_table(table.filter(mask), path)
    return paths


JOBS = [
    (rides.archive, rides_sql.RIDE_STREAM_ARCHIVE_SQL),
    (rides.validate, rides_sql.RIDE_STREAM_VALIDATE_SQL),
    (rides.dedup, rides_sql.RIDE_STREAM_DEDUP_SQL),
    (rides.vendor_ride_counts, rides_sql.VENDOR_RIDE_COUNTS_SQL),
    (rides.minute_revenue, rides_sql.MINUTE_REVENUE_STREAM_SQL),
    (rides.vendor_minute_counts, rides_sql.VENDOR_MINUTE_COUNTS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_restarts_give_the_batch_answer(spark, mid_dir, scratch_dir, job, sql):
    staging = os.path.join(scratch_dir, "pieces")
    os.makedirs(staging)
    pieces = split_log(mid_dir, staging, 4)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for path in pieces[:2]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    first = job(spark, rides.file_messages(spark, inbox, max_files_per_trigger=1), inbox).collect()
    assert first, "the first two pieces produce output"
    for path in pieces[2:]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    final = job(spark, rides.file_messages(spark, inbox, max_files_per_trigger=1), inbox)
    assert_same_rows(final, sql, mid_dir)
    rerun = job(spark, rides.file_messages(spark, inbox), inbox).collect()
    assert normalised(rerun) == normalised(final.collect())


def _ride(vendor: int, amount: float) -> bytes:
    # A made-up ride message for the test.
    return json.dumps({"vendorId": vendor, "passenger_count": 1, "trip_distance": 1.0,
                       "payment_type": 1, "total_amount": amount}).encode()


def _write_messages(folder: str, rows: list[tuple]) -> None:
    for k, (offset, ts, value) in enumerate(rows):
        table = pa.table({
            "key": pa.array([b'{"vendorId": 1}'], pa.binary()), "value": pa.array([value], pa.binary()),
            "topic": ["taxi_rides.json"], "partition": pa.array([0], pa.int32()),
            "offset": pa.array([offset], pa.int64()),
            "timestamp": pa.array([ts], pa.timestamp("us", tz="UTC"))})
        path = os.path.join(folder, f"m-{k:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (k + 1, k + 1))  # streams read files by age, and files of one millisecond in any order


def test_messages_over_an_hour_late_are_ignored(spark, scratch_dir):
    day = dt.datetime(2021, 3, 1, tzinfo=UTC)
    rows = [(0, day.replace(hour=10, second=10), _ride(1, 10.0)),
            (1, day.replace(hour=13), _ride(1, 10.0)),
            (2, day.replace(hour=10, second=20), _ride(1, 10.0)),
            (3, day.replace(hour=12, minute=30), _ride(1, 10.0))]
    inbox = os.path.join(scratch_dir, "late")
    os.makedirs(inbox)
    _write_messages(inbox, rows)
    counts = rides.vendor_minute_counts(spark, rides.file_messages(spark, inbox, max_files_per_trigger=1), inbox)
    got = sorted((r.window_start.hour, r.window_start.minute, r.rides) for r in counts.collect())
    assert got == [(10, 0, 1), (12, 30, 1), (13, 0, 1)]


def test_window_state_expires_and_each_batch_emits_new_totals(spark, scratch_dir):
    day = dt.datetime(2021, 3, 1, tzinfo=UTC)
    # Two rides of one window in different batches, then time moves on by over an hour.
    times = [day.replace(hour=10), day.replace(hour=10, second=30), day.replace(hour=10, minute=59), day.replace(hour=11, minute=2)]
    inbox = os.path.join(scratch_dir, "expiring")
    os.makedirs(inbox)
    _write_messages(inbox, [(at, time, _ride(1, 10.0)) for at, time in enumerate(times)])
    rides.vendor_minute_counts(spark, rides.file_messages(spark, inbox, max_files_per_trigger=1), inbox)
    _, sink = rides.stream_location(spark, "vendor_minute_counts", inbox)

    def per_batch(name):
        rows = spark.read.parquet(f"{sink}/{name}").collect()
        return {b: sorted((r.window_start.strftime("%H:%M"), r.rides) for r in rows if r.batch_id == b) for b in
                sorted({r.batch_id for r in rows})}

    assert per_batch("changes") == {0: [("10:00", 1)], 1: [("10:00", 2)], 2: [("10:59", 1)], 3: [("11:02", 1)]}
    assert per_batch("windows") == {2: [("10:00", 2), ("10:59", 1)], 3: [("10:59", 1), ("11:02", 1)]}


def test_validation_rules_and_rejects(spark, scratch_dir):
    day = dt.datetime(2021, 3, 1, 8, tzinfo=UTC)
    # Made-up message values covering each validation rule.
    values = [
        _ride(2, 40.0),
        b'{"vendorId": "7", "passenger_count": 2, "trip_distance": 3, "payment_type": 1, "total_amount": 39.99}',
        b'{"vendorId": 1, "passenger_count": "2", "trip_distance": 1.0, "payment_type": 1, "total_amount": 5}',
        b'{"vendorId": 1, "passenger_count": 2.0, "trip_distance": 1.0, "payment_type": 1, "total_amount": 5}',
        b'{"vendorId": 1, "passenger_count": 2, "trip_distance": 1.0, "payment_type": 1}',
        b'{"vendorId": 1, "passenger_count": null, "trip_distance": 1.0, "payment_type": 1, "total_amount": 5}',
        b'{"vendorId": 1, "passenger_count": 2, "trip_dis',
        b"not json",
        None,
        b'[1, 2, 3]',
        b'{"vendorId": "x1", "passenger_count": 2, "trip_distance": 1.0, "payment_type": 1, "total_amount": 5}',
    ]
    inbox = os.path.join(scratch_dir, "rules")
    os.makedirs(inbox)
    _write_messages(inbox, [(i, day, v) for i, v in enumerate(values)])
    valid = rides.validate(spark, rides.file_messages(spark, inbox), inbox)
    got = sorted((r.offset, r.vendorId, r.passenger_count, r.trip_distance, r.total_amount) for r in valid.collect())
    assert got == [(0, 2, 1, 1.0, 40.0), (1, 7, 2, 3.0, 39.99)]
    rejected = {r.offset: r.reason for r in rides.rejects(spark, inbox).collect()}
    assert set(rejected) == set(range(2, len(values)))
    assert rejected[8] == "null value" and rejected[7] == "not valid JSON"
    assert rejected[9] == "not a JSON object" and rejected[4] == "missing or invalid total_amount"
    branch = rides.price_branch(spark, rides.file_messages(spark, inbox), inbox)
    assert {r.source_offset: r.destination for r in branch.collect()} == {
        0: "taxi_rides.high_amount", 1: "taxi_rides.low_amount"}


def test_avro_decode_keeps_decodable_messages(spark, mid_dir):
    decoded = rides.run_ride_avro_decode(spark, mid_dir)
    cols, avro_rows = duckdb_rows("SELECT count(*) FROM ride_messages WHERE topic = 'taxi_rides.avro'", mid_dir)
    n = decoded.count()
    assert 0 < n <= avro_rows[0][0]
    assert decoded.filter("vendorId IS NULL OR total_amount IS NULL").count() == 0
    assert dict(decoded.dtypes)["trip_distance"] == "float"


def test_avro_decode_equals_plain_python_decoding(spark, mid_dir):
    from ridelake.functions import avro
    expected = set()
    messages = read_raw_messages(spark, mid_dir)
    for r in messages:
        if r.topic != "taxi_rides.avro":
            continue
        try:
            value = avro_records.decode_record(r.value, avro.RIDE_VALUE_FIELDS, 102)
        except avro_records.AvroDecodeError:
            continue
        try:
            key = avro_records.decode_record(r.key, avro.RIDE_KEY_FIELDS, 101)[0]
        except avro_records.AvroDecodeError:
            key = None
        expected.add((r.partition, r.offset, key, *value))
    got = {(r.partition, r.offset, r.key_vendor_id, r.vendorId, r.passenger_count, r.trip_distance,
            r.payment_type, r.total_amount) for r in rides.run_ride_avro_decode(spark, mid_dir).collect()}
    assert got == expected


def test_avro_publish_round_trips_the_rides(spark, small_dir):
    from ridelake.functions import avro
    from ridelake.sources.tables import read_trips
    from ridelake.streaming import publish
    messages = publish.run_ride_avro_publish(spark, small_dir).collect()
    decoded = sorted(avro_records.decode_record(m.value, avro.RIDE_VALUE_FIELDS, 102) for m in messages)
    keys = sorted(avro_records.decode_record(m.key, avro.RIDE_KEY_FIELDS, 101)[0] for m in messages)
    rows = publish.ride_fields(read_trips(spark, small_dir, "yellow")).collect()
    import struct
    want = sorted((r.vendorId, r.passenger_count, struct.unpack("<f", struct.pack("<f", r.trip_distance))[0],
                   r.payment_type, struct.unpack("<f", struct.pack("<f", r.total_amount))[0]) for r in rows)
    assert decoded == want and keys == sorted(r.vendorId for r in rows)


def read_raw_messages(spark, source_dir):
    from ridelake.sources.tables import read_raw
    return read_raw(spark, source_dir, "ride_messages").collect()


def test_each_fresh_sink_starts_from_the_earliest_offset(spark, small_dir, scratch_dir):
    from ridelake.session import OUTPUT_ROOT_KEY
    source = table_path(small_dir, "ride_messages")
    previous = spark.conf.get(OUTPUT_ROOT_KEY, None)
    try:
        counts = []
        for run in ("first", "second"):
            spark.conf.set(OUTPUT_ROOT_KEY, os.path.join(scratch_dir, run))
            counts.append(rides.archive(spark, rides.file_messages(spark, source), source).count())
        assert counts[0] == counts[1] > 0
    finally:
        if previous is None:
            spark.conf.unset(OUTPUT_ROOT_KEY)
        else:
            spark.conf.set(OUTPUT_ROOT_KEY, previous)
