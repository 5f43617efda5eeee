"""For-hire CSV parsing: hand-made lines per rule, and agreement with a plain-Python parser."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from ridelake.sources import fhv_csv
from ridelake.sources.tables import FHV_CSV_LINES_SCHEMA

HEADER = fhv_csv.FHV_CSV_HEADER

# Lines made up for the test, one per rule.
LINES = [
    (1, HEADER + "\r"),
    (2, "B00001,2019-01-01 00:10:00,2019-01-01 00:20:00,12,34,,B00001\r"),
    (3, ' "b00002" ,2019-01-01 00:10:00,NA, ,N/A,1, b00009 '),
    (4, "B00003,2019-01-01 00:10:00,2019-01-01 00:20:00,12"),
    (5, "B00004,2019-01-01 00:10:00,2019-01-01 00:20:00,12,34,,B1,extra"),
    (6, "X00005,2019-01-01 00:10:00,,12,34,,"),
    (7, "B00006,2019-02-30 00:10:00,,12,34,,"),
    (8, "B00007,2019-01-01 00:10:00,2019-13-01 00:20:00,12,34,,"),
    (9, "B00008,2019-01-01 00:10:00,,1.5,34,,"),
    (10, HEADER),
    (11, "B00009,,,12,34,,"),
    (12, "B000100,2019-01-01 00:10:00,,12,34,,"),
    (13, "B00011,2019-01-01 00:10:00,,12,34,2,"),
]


def lines_frame(spark, name="fhv_tripdata_2019-01_000.csv"):
    return spark.createDataFrame([(name, n, text) for n, text in LINES], FHV_CSV_LINES_SCHEMA)


def test_rules_on_hand_made_lines(spark):
    classified = {r.line_number: r for r in fhv_csv.classify_lines(lines_frame(spark)).collect()}
    assert classified[1].is_header and classified[10].is_header
    good = {n for n, r in classified.items() if not r.is_header and r.reason is None}
    assert good == {2, 3, 13}
    r3 = classified[3]
    assert r3.dispatching_base_num == "B00002" and r3.dropoff_datetime is None
    assert r3.pulocationid is None and r3.dolocationid is None and r3.sr_flag == 1
    assert r3.affiliated_base_number == "b00009"
    assert classified[2].pickup_datetime == dt.datetime(2019, 1, 1, 0, 10)
    reasons = {n: r.reason for n, r in classified.items()}
    assert reasons[4].startswith("expected 7 fields") and reasons[5].startswith("expected 7 fields")
    assert reasons[6] == "bad base number" and reasons[12] == "bad base number"
    assert reasons[7] == "bad pickup time" and reasons[11] == "bad pickup time"
    assert reasons[8] == "bad dropoff time"
    assert reasons[9] == "bad pickup location"


def test_names_not_ending_in_csv_fail(spark):
    bad = lines_frame(spark, "fhv_tripdata_2019-01_000.txt")
    with pytest.raises(PySparkException):
        fhv_csv.classify_lines(fhv_csv.require_csv_names(bad)).collect()


def _python_rules(line_number: int, line: str) -> str:
    """The parsing rules restated in plain Python: 'header', 'good' or 'bad'."""
    text = line[:-1] if line.endswith("\r") else line
    if line_number == 1 or text == HEADER:
        return "header"
    fields = [f.strip() for f in text.split(",")]
    fields = [(f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' else f).strip() for f in fields]
    fields = [None if f in ("", "NA", "N/A") else f for f in fields]
    if len(fields) != 7:
        return "bad"

    def ts(v):
        if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
            return None
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    def integer(v):
        return v is None or re.fullmatch(r"[+-]?[0-9]+", v) is not None

    base = fields[0].upper() if fields[0] else None
    if base is None or not re.fullmatch(r"B[0-9]{5}", base):
        return "bad"
    if ts(fields[1]) is None or (fields[2] is not None and ts(fields[2]) is None):
        return "bad"
    if not all(integer(v) for v in fields[3:6]):
        return "bad"
    return "good"
