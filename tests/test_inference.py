"""Types inferred from all values, and how they differ between files."""

from __future__ import annotations

import pytest

from ridelake.operators.inference import column_types
from ridelake.plans.audits import csv_schema_drift
from ridelake.sources.fhv_csv import FHV_CSV_HEADER


@pytest.mark.parametrize("values, expected", [
    ([None, None], "void"), ([], "void"),
    (["9223372036854775807", "-9223372036854775808", "+1"], "bigint"),
    (["9223372036854775808"], "string"), (["-9223372036854775809", "1"], "string"),
    (["1", "-2.50", None], "double"), (["1.", "2"], "string"), ([".5"], "string"), (["1e3"], "string"), (["1\n"], "string"),
    (["2020-02-29 00:00:00", "1999-12-31 23:59:59"], "timestamp"), (["2019-02-29 00:00:00"], "string"),
    (["2020-01-01 24:00:00"], "string"), (["2020-1-01 00:00:00"], "string"), (["2020-01-01 00:00:00", "3"], "string"),
    (["", "1"], "string"), (["٣"], "string"),
])
def test_type_of_values(spark, values, expected):
    rows = spark.createDataFrame([("a", [v]) for v in values] + [("a", None)], "f string, v array<string>")
    found = column_types(rows, "v", 1, ["f"]).collect()
    assert [(r.position, r.inferred_type) for r in found] == [(1, expected)]
    assert sum(found[0][2:7]) == len(values)


def test_files_without_lines_and_drifting_columns(spark):
    # Made-up files: the second has no data, and the third a text where the first has a number.
    lines = {"a.csv": ["B00001,2019-01-01 00:00:00,,7,8,,x\r", FHV_CSV_HEADER, "too,short"], "b.csv": [],
             "c.csv": ['"b00002",2019-01-01 00:00:00,NA,seven, 8 ,,N/A']}
    rows = [(name, at, line) for name, data in lines.items() for at, line in enumerate([FHV_CSV_HEADER, *data], 1)]
    found = csv_schema_drift(spark.createDataFrame(rows, "source_file string, line_number long, line string")).collect()
    types = {(r.source_file, r.column_name): r.inferred_type for r in found}
    assert len(found) == 21 and {r.column_name for r in found if r.drifts} == {"PUlocationID"}
    assert {t for (name, _), t in types.items() if name == "b.csv"} == {"void"}
    assert types["a.csv", "Affiliated_base_number"] == "string" and types["c.csv", "Affiliated_base_number"] == "void"
    assert types["a.csv", "PUlocationID"] == "bigint" and types["a.csv", "pickup_datetime"] == "timestamp"
