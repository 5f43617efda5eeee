"""The revenue mart kept current month by month equals one computed from all files at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import versions
from ridelake.plans import mart_update, warehouse
from ridelake.sources.tables import file_month, read_trips, read_zones


def whole_mart(trips, zones):
    staged = {service: warehouse.stage_trips(raw, service) for service, raw in trips.items()}
    return warehouse.monthly_zone_revenue(warehouse.fact_trips(staged["green"], staged["yellow"], zones))


def assert_same(a, b):
    assert a.columns == b.columns and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_repeated_corrected_and_interrupted_months(spark, small_dir, scratch_dir, monkeypatch):
    zones = read_zones(spark, small_dir)
    trips = {s: read_trips(spark, small_dir, s).where(file_month().isin("2020-01", "2020-02")) for s in ("green", "yellow")}
    # Made up: a February file that repeats January's yellow trips with an earlier dropoff, so each displaces one.
    january = trips["yellow"].where(file_month() == "2020-01")
    trips["yellow"] = trips["yellow"].union(january.withColumns({
        "tpep_dropoff_datetime": F.col("tpep_dropoff_datetime") - F.expr("INTERVAL 1 DAY"), "PULocationID": F.lit(43),
        "source_file": F.lit("yellow_tripdata_2020-02.parquet")}))

    def take_in(month, rows=trips):
        arrived = {s: raw.where(file_month() == month) for s, raw in rows.items()}
        return mart_update.take_in_month(spark, scratch_dir, month, arrived, zones)

    take_in("2020-01")
    moved = {(r.service_type, str(r.revenue_month)[:7]): r for r in take_in("2020-02").collect()}
    assert moved["Yellow", "2020-01"].trips_before > 0
    assert_same(mart_update.current_mart(spark, scratch_dir), whole_mart(trips, zones))

    assert take_in("2020-01").count() == 0
    assert_same(mart_update.current_mart(spark, scratch_dir), whole_mart(trips, zones))

    corrected = trips | {"yellow": trips["yellow"].where("VendorID = 1")}

    def lost(*_):
        raise OSError("stopped before the record")

    with monkeypatch.context() as patched:
        patched.setattr(mart_update, "add_record", lost)
        with pytest.raises(OSError):
            take_in("2020-02", corrected)
    assert_same(mart_update.current_mart(spark, scratch_dir), whole_mart(trips, zones))

    take_in("2020-02", corrected)
    february = {s: trips[s].where(file_month() == "2020-01").union(corrected[s].where(file_month() == "2020-02")) for s in trips}
    assert_same(mart_update.current_mart(spark, scratch_dir), whole_mart(february, zones))

    with pytest.raises(ValueError, match="zone lookup"):
        mart_update.take_in_month(spark, scratch_dir, "2020-03", trips, zones.where("LocationID > 1"))


def test_only_one_run_can_write_the_next_record(spark, scratch_dir):
    assert versions.read_record(spark, scratch_dir) == (0, {})
    assert versions.add_record(spark, scratch_dir, {"current": "a"}, 0) == 1
    with pytest.raises(RuntimeError, match="another run"):
        versions.add_record(spark, scratch_dir, {"current": "b"}, 0)
    assert versions.add_record(spark, scratch_dir, {"current": "é"}, 1) == 2
    assert versions.read_record(spark, scratch_dir) == (2, {"current": "é"})
    assert versions.read_record(spark, scratch_dir, 1) == (1, {"current": "a"})
