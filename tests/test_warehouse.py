"""Warehouse models: staging, dimension, fact table and revenue mart."""

from __future__ import annotations

import datetime as dt

from ridelake.plans import warehouse as wh
from ridelake.plans import warehouse_sql as sql
from tests.oracle import assert_same_rows

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Zones and trips below are made up for the test.
ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (43, "Manhattan", "Central Park", "Yellow Zone"),
    (74, "Manhattan", "East Harlem North", "Boro Zone"),
    (264, "Unknown", "NV", "N/A"),
    (265, "Unknown", None, "N/A"),
]


def green_rows():
    # vendor, pickup, dropoff, PU, DO, passengers, distance, payment, total
    base = [
        (1, "2020-01-01 00:10:00", "2020-01-01 00:20:00", 74, 43, 1.0, 2.0, 1, 10.0),
        (1, "2020-01-01 00:10:00", "2020-01-01 00:30:00", 74, 1, 2.0, 9.0, 2, 50.0),
        (None, "2020-01-01 00:40:00", "2020-01-01 00:50:00", 74, 43, 1.0, 1.0, 1, 7.0),
        (2, "2020-01-31 23:59:59", "2020-02-01 00:10:00", 74, 43, None, 4.0, 0, 20.0),
        (2, "2019-12-31 23:59:59", "2020-01-01 00:05:00", 43, 999, 1.0, 1.0, 2, 5.0),
    ]
    out = []
    for v, pu, do, pul, dol, pc, dist, pay, total in base:
        out.append((v, ts(pu), ts(do), "N", 1.0, pul, dol, pc, dist, total, 0.0, 0.0, 0.0, 0.0,
                    None, 0.0, total, pay, 1.0, 0.0, "green_tripdata_2020-01.parquet"))
    return out


def yellow_rows():
    base = [
        (1, "2020-01-01 00:10:00", "2020-01-01 00:25:00", 43, 74, 3.0, 3.0, 1, 40.0),
        (2, "2020-01-01 00:00:00", "2020-01-01 00:15:00", 74, 264, 1.0, 5.0, 6, 15.0),
        (2, "2020-02-01 00:00:00", "2020-02-01 00:05:00", 43, 43, 2.0, 0.5, 4, -4.5),
    ]
    out = []
    for v, pu, do, pul, dol, pc, dist, pay, total in base:
        out.append((v, ts(pu), ts(do), pc, dist, 1.0, "N", pul, dol, pay, total, 0.0, 0.0, 0.0,
                    0.0, 0.0, total, 0.0, "yellow_tripdata_2020-01.parquet"))
    return out


def naive(text: str) -> dt.datetime:
    """Timestamps come back from Spark as naive UTC datetimes (session and process in UTC)."""
    return dt.datetime.fromisoformat(text)


def frames(spark):
    from ridelake.sources.tables import GREEN_SCHEMA, YELLOW_SCHEMA, ZONES_SCHEMA
    return (spark.createDataFrame(green_rows(), GREEN_SCHEMA),
            spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA),
            spark.createDataFrame(ZONES, ZONES_SCHEMA))


def test_staging_drops_vendorless_and_keeps_earliest_dropoff(spark):
    green, _, _ = frames(spark)
    staged = wh.stage_trips(green, "green").collect()
    assert len(staged) == 3
    g1 = [r for r in staged if r.pickup_datetime == naive("2020-01-01 00:10:00")][0]
    assert g1.tripid == "fda3cd5f1d331c443e6a44f9656a2382"
    assert g1.dropoff_datetime == naive("2020-01-01 00:20:00")
    assert g1.payment_type_description == "Credit card"
    g4 = [r for r in staged if r.payment_type == 0][0]
    assert g4.payment_type_description is None and g4.passenger_count is None


def test_staging_schema_is_declared(spark):
    _, yellow, _ = frames(spark)
    staged = wh.stage_trips(yellow, "yellow")
    assert staged.columns == wh.STAGING_COLUMNS
    types = dict(staged.dtypes)
    assert types["trip_distance"] == "decimal(38,9)" and types["vendorid"] == "bigint"
    rows = staged.collect()
    assert all(r.trip_type == 1 and float(r.ehail_fee) == 0.0 for r in rows)


def test_integer_cast_rounds_half_away_from_zero(spark):
    from ridelake.functions.columns import to_integer
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.4,), (None,)], "x double")
    assert [r[0] for r in df.select(to_integer("x")).collect()] == [3, -3, 1, None]


def test_fact_and_mart_on_hand_rows(spark):
    green, yellow, zones = frames(spark)
    fact = wh.fact_trips(wh.stage_trips(green, "green"), wh.stage_trips(yellow, "yellow"), zones)
    assert fact.columns == wh.FACT_COLUMNS
    assert fact.count() == 4
    mart = {(r.revenue_zone, r.revenue_month.month, r.service_type): r
            for r in wh.monthly_zone_revenue(fact).collect()}
    assert len(mart) == 3
    eh = mart[("East Harlem North", 1, "Green")]
    assert float(eh.revenue_monthly_total_amount) == 30.0 and eh.total_monthly_trips == 2
    assert eh.avg_montly_passenger_count == 1.0 and eh.avg_montly_trip_distance == 3.0
    assert eh.revenue_monthly_ehail_fee is None
    cp = mart[("Central Park", 2, "Yellow")]
    assert float(cp.revenue_monthly_total_amount) == -4.5
    dup = wh.duplicate_trip_ids(fact).collect()
    assert [(r.tripid, r.occurrences) for r in dup] == [("fda3cd5f1d331c443e6a44f9656a2382", 2)]


def test_dim_zones_renames_boro(spark):
    _, _, zones = frames(spark)
    rows = {r.locationid: r for r in wh.dim_zones(zones).collect()}
    assert rows[74].service_zone == "Green Zone"
    assert rows[265].zone is None


def test_mart_matches_sql(spark, mid_dir):
    assert_same_rows(wh.run_monthly_zone_revenue(spark, mid_dir), sql.MONTHLY_ZONE_REVENUE_SQL, mid_dir)


def test_staging_matches_sql(spark, odd_dir):
    assert_same_rows(wh.staged(spark, odd_dir, "green"), sql.STG_GREEN_TRIPS_SQL, odd_dir)
    assert_same_rows(wh.staged(spark, odd_dir, "yellow"), sql.STG_YELLOW_TRIPS_SQL, odd_dir)


def test_fact_table_is_published(spark, small_dir):
    first = wh.run_fact_trips(spark, small_dir).count()
    again = wh.run_fact_trips(spark, small_dir).count()
    assert first == again == spark.table("fact_trips").count()
    assert_same_rows(spark.table("fact_trips"), sql.FACT_TRIPS_SQL, small_dir)




def test_mart_refresh_is_repeatable(spark, small_dir):
    first = {name: sorted(map(tuple, spark.table(name).collect()), key=str) for name in
             _refresh_tables(spark, small_dir)}
    second = {name: sorted(map(tuple, spark.table(name).collect()), key=str) for name in
              _refresh_tables(spark, small_dir)}
    assert first == second
    report = {(r.model, r.column_name, r.check): r.status for r in spark.table("data_check_report").collect()}
    assert len(report) == 11
    assert_same_rows(spark.table("monthly_zone_revenue"), sql.MONTHLY_ZONE_REVENUE_SQL, small_dir)


def _refresh_tables(spark, source_dir):
    wh.run_revenue_mart_refresh(spark, source_dir)
    return ["stg_green_trips", "stg_yellow_trips", "dim_zones", "fact_trips", "monthly_zone_revenue"]
