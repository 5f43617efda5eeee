"""The same answer computed two ways."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.plans import reports
from ridelake.sources.tables import read_trips, read_zones
from tests.oracle import normalised


def test_comma_join_in_sql_equals_explicit_joins(spark, mid_dir):
    read_trips(spark, mid_dir, "yellow").createOrReplaceTempView("yellow_view")
    read_zones(spark, mid_dir).createOrReplaceTempView("zones_view")
    via_sql = spark.sql("""
        SELECT t.tpep_pickup_datetime AS pickup_datetime, t.tpep_dropoff_datetime AS dropoff_datetime,
               t.total_amount,
               concat_ws('', a.Borough, ' / ', a.Zone) AS pickup_loc,
               concat_ws('', b.Borough, ' / ', b.Zone) AS dropoff_loc,
               date_trunc('day', t.tpep_dropoff_datetime) AS dropoff_day
        FROM yellow_view t, zones_view a, zones_view b
        WHERE t.PULocationID = a.LocationID AND t.DOLocationID = b.LocationID""")
    plan = via_sql._jdf.queryExecution().optimizedPlan().toString()
    assert "Inner" in plan and "CartesianProduct" not in plan
    assert normalised(via_sql.collect()) == normalised(reports.run_trips_with_locations(spark, mid_dir).collect())


def test_declared_hourly_equals_green_hourly(spark, mid_dir):
    declared = reports.run_hourly_revenue_declared(spark, mid_dir)
    green = reports.hourly_zone_revenue(read_trips(spark, mid_dir, "green"), "green").select(
        "hour", F.col("zone").cast("int"), F.col("amount"), F.col("number_records").cast("int"))
    assert normalised(declared.collect()) == normalised(green.collect())


def test_sql_view_counts_equal_dataframe_counts(spark, mid_dir):
    via_sql = {r.service_type: r.trips for r in reports.run_service_trip_counts(spark, mid_dir).collect()}
    assert via_sql == {"green": read_trips(spark, mid_dir, "green").count(),
                       "yellow": read_trips(spark, mid_dir, "yellow").count()}
