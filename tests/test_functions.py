"""Column helpers and the Avro record codec."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridelake.functions import avro
from ridelake.functions.columns import base_id, location_label, payment_type_description, trip_id
from tests import avro_records


def test_base_id_examples(spark):
    df = spark.createDataFrame([("B02682",), ("B02884",), ("B05000",), (None,), ("B00007",)], "b string")
    assert [r[0] for r in df.select(base_id("b")).collect()] == ["e/a7a", "s/b44", "e/1388", None, "s/007"]


def test_base_id_rejects_a_non_integer_tail(spark):
    df = spark.createDataFrame([("BXYZ12",)], "b string")
    with pytest.raises(PySparkException):
        df.select(base_id("b")).collect()


def test_base_id_plan_has_no_python(spark):
    df = spark.createDataFrame([("B02682",)], "b string").select(base_id("b"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_payment_descriptions(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6, 0, 7, None]], "c long")
    got = [r[0] for r in df.select(payment_type_description("c")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", None, None, None]


def test_trip_id_example(spark):
    df = spark.createDataFrame([(1,)], "v long").select(
        trip_id(F.col("v"), F.to_timestamp(F.lit("2020-01-01 00:10:00"))))
    assert df.first()[0] == "fda3cd5f1d331c443e6a44f9656a2382"


def test_location_label_keeps_a_null_part_as_empty(spark):
    df = spark.createDataFrame([("Unknown", None), ("Queens", "Astoria ")], "b string, z string")
    assert [r[0] for r in df.select(location_label("b", "z")).collect()] == ["Unknown / ", "Queens / Astoria "]


def test_avro_example_body():
    record = avro_records.encode_record((1, 2, 1.5, 1, 40.0), avro.RIDE_VALUE_FIELDS, 102)
    assert record[:5] == b"\x00\x00\x00\x00\x66"
    assert record[5:].hex(" ") == "02 04 00 00 c0 3f 02 00 00 20 42"


def test_avro_round_trip_and_zigzag_extremes():
    values = (-(1 << 31), (1 << 31) - 1, 0.1, -1, 1e30)
    fields = [("a", "int"), ("b", "int"), ("c", "float"), ("d", "int"), ("e", "float")]
    decoded = avro_records.decode_record(avro_records.encode_record(values, fields, 7), fields, 7)
    assert decoded[:2] == values[:2] and decoded[3] == -1
    assert abs(decoded[2] - 0.1) < 1e-7


@pytest.mark.parametrize("raw, message", [
    (None, "no bytes"),
    (b"\x00\x00\x00\x00\x66\x02", "truncated int"),  # body cut after the first field
    (b"\x01\x00\x00\x00\x66\x02", "missing frame"),
    (b"\x00\x00\x00\x00\x65\x02\x04\x00\x00\xc0\x3f\x02\x00\x00\x20\x42", "unexpected schema id"),
    (b"\x00\x00\x00\x00\x66\x02\x04\x00\x00\xc0\x3f\x02\x00\x00\x20\x42\x00", "trailing bytes"),
])
def test_avro_decode_failures(raw, message):
    # Deliberately corrupted frames, made up for the test.
    with pytest.raises(avro_records.AvroDecodeError, match=message):
        avro_records.decode_record(raw, avro.RIDE_VALUE_FIELDS, 102)


def test_avro_columns_equal_single_records():
    rng = random.Random(1)
    whole = [0, -1, 63, 64, -64, -65, 8191, 8192, (1 << 31) - 1, -(1 << 31), *(rng.randrange(-1 << 31, 1 << 31) for _ in range(90))]
    rows = [(rng.choice(whole), rng.choice(whole), rng.uniform(-1e6, 1e6), rng.choice(whole), rng.choice([0.1, 1e30, -2.5]))
            for _ in range(400)]
    columns = [pa.array(c, pa.int32() if kind == "int" else pa.float64())
               for c, (_, kind) in zip(zip(*rows), avro.RIDE_VALUE_FIELDS)]
    encoded = avro.encode_columns(columns, avro.RIDE_VALUE_FIELDS, 102).to_pylist()
    assert encoded == [avro_records.encode_record(row, avro.RIDE_VALUE_FIELDS, 102) for row in rows]
    assert avro.encode_columns([c.slice(0, 0) for c in columns], avro.RIDE_VALUE_FIELDS, 102).to_pylist() == []

    # Deliberately corrupted frames: cut short, changed and prolonged at random.
    damaged = [None, b"", b"\0"] + encoded
    for record in encoded:
        changed = bytearray(record)
        changed[rng.randrange(len(changed))] = rng.choice([0, 0x80, 0xFF, 3])
        damaged += [record[:rng.randrange(len(record))], bytes(changed), record + b"\x02"]
    expected = []
    for record in damaged:
        try:
            expected.append((*avro_records.decode_record(record, avro.RIDE_VALUE_FIELDS, 102), None))
        except avro_records.AvroDecodeError as error:
            expected.append((None,) * 5 + (str(error),))
    fields, errors = avro.decode_columns(pa.array([b"x", *damaged], pa.binary()).slice(1), avro.RIDE_VALUE_FIELDS, 102)
    found = list(zip(*[f.to_pylist() for f in fields], errors.to_pylist()))
    assert repr(found) == repr(expected)  # as text, since a damaged float may be no number
    assert {row[-1] for row in found} > {None, "truncated int", "truncated float", "trailing bytes"}
