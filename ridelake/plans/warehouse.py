"""Warehouse models: staging, zone dimension, fact table and revenue mart.

Raw monthly trip files are staged per service (vendorless rows dropped, one row
per vendor and pickup time, typed columns, a hashed trip id and a payment
label), then unioned into a star-schema fact table whose pickup and dropoff
zones both lie in a known borough, and finally rolled up into the monthly
revenue mart per pickup zone name, month and service.

Plan shape: staging needs one shuffle on (vendor, pickup time); the fact table
adds two broadcast joins against the size-checked zone dimension (no shuffle of
the trips); the mart is a hash aggregate with map-side partial aggregation, so
a hot pickup zone is pre-reduced in every task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    month_start,
    payment_type_description,
    to_integer,
    to_money,
    trip_id,
)
from ridelake.operators.dedup import first_per_key
from ridelake.operators.joins import dimension, prefixed
from ridelake.operators.sinks import publish_table
from ridelake.sources.tables import TRIP_TIME_COLUMNS, read_trips, read_zones

STAGING_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
]

# Charges summed by the monthly revenue mart, in output order.
MART_CHARGES = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]

SERVICE_LABELS = {"green": "Green", "yellow": "Yellow"}


def dedup_trips(raw: DataFrame, service: str) -> DataFrame:
    """Raw rows that staging keeps: vendor present, one row per (vendor, pickup time).

    Among rows sharing a vendor and pickup time, the kept row is the least by
    dropoff time, pickup zone, dropoff zone, total amount and then every other
    column in source order (ascending, NULLs last), so reruns keep the same row.
    """
    pickup, dropoff = TRIP_TIME_COLUMNS[service]
    return first_per_key(
        raw.filter(F.col("VendorID").isNotNull()),
        keys=["VendorID", pickup],
        order=[dropoff, "PULocationID", "DOLocationID", "total_amount"],
    )


def type_staging(kept: DataFrame, service: str) -> DataFrame:
    """Project kept raw rows onto the 22 typed staging columns."""
    pickup, dropoff = TRIP_TIME_COLUMNS[service]
    if service == "yellow":
        trip_type = F.lit(1).cast("bigint")
        ehail_fee = F.lit(0).cast("decimal(38,9)")
    else:
        trip_type = to_integer("trip_type")
        ehail_fee = to_money("ehail_fee")
    cols = {
        "tripid": trip_id("VendorID", pickup),
        "vendorid": to_integer("VendorID"),
        "ratecodeid": to_integer("RatecodeID"),
        "pickup_locationid": to_integer("PULocationID"),
        "dropoff_locationid": to_integer("DOLocationID"),
        "pickup_datetime": F.col(pickup),
        "dropoff_datetime": F.col(dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": to_integer("passenger_count"),
        "trip_distance": to_money("trip_distance"),
        "trip_type": trip_type,
        "fare_amount": to_money("fare_amount"),
        "extra": to_money("extra"),
        "mta_tax": to_money("mta_tax"),
        "tip_amount": to_money("tip_amount"),
        "tolls_amount": to_money("tolls_amount"),
        "ehail_fee": ehail_fee,
        "improvement_surcharge": to_money("improvement_surcharge"),
        "total_amount": to_money("total_amount"),
        "payment_type": to_integer("payment_type"),
        "payment_type_description": payment_type_description(to_integer("payment_type")),
        "congestion_surcharge": to_money("congestion_surcharge"),
    }
    return kept.select(*[cols[name].alias(name) for name in STAGING_COLUMNS])


def stage_trips(raw: DataFrame, service: str) -> DataFrame:
    """Staged trips of one service (``green`` or ``yellow``)."""
    return type_staging(dedup_trips(raw, service), service)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension; ``Boro`` becomes ``Green`` inside ``service_zone``."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips of both services whose two zones lie in a known borough.

    ``zones`` is the raw lookup (LocationID, Borough, Zone, ...); it is filtered
    to known boroughs and joined twice, once per role, as a checked broadcast.
    """
    known = zones.filter(F.col("Borough") != "Unknown").select(
        F.col("LocationID").alias("locationid"), F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"))
    known = dimension(known)
    pickup = prefixed(known, "pu_")
    dropoff = prefixed(known, "do_")
    trips = (stg_green.withColumn("service_type", F.lit(SERVICE_LABELS["green"]))
             .unionByName(stg_yellow.withColumn("service_type", F.lit(SERVICE_LABELS["yellow"]))))
    joined = (trips
              .join(pickup, trips["pickup_locationid"] == pickup["pu_locationid"], "inner")
              .join(dropoff, trips["dropoff_locationid"] == dropoff["do_locationid"], "inner"))
    return joined.select(*[
        {"pickup_borough": F.col("pu_borough"), "pickup_zone": F.col("pu_zone"),
         "dropoff_borough": F.col("do_borough"), "dropoff_zone": F.col("do_zone")}
        .get(c, F.col(c)).alias(c) for c in FACT_COLUMNS
    ])


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue mart per pickup zone name, pickup month and service.

    Sums stay exact decimals; means divide an exact sum by the non-NULL count.
    """
    aggs = [F.sum(src).alias(dst) for src, dst in MART_CHARGES]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        (F.sum("passenger_count").cast("double") / F.count("passenger_count"))
        .alias("avg_montly_passenger_count"),
        (F.sum("trip_distance").cast("double") / F.count("trip_distance"))
        .alias("avg_montly_trip_distance"),
    ]
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                         month_start("pickup_datetime").alias("revenue_month"),
                         F.col("service_type"))
            .agg(*aggs))


def duplicate_trip_ids(fact: DataFrame) -> DataFrame:
    """Trip ids carried by more than one fact row (green and yellow collisions)."""
    return (fact.filter(F.col("tripid").isNotNull())
            .groupBy("tripid").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


# ---------------------------------------------------------------------------
# Jobs over a source directory.


def staged(spark: SparkSession, source_dir: str, service: str) -> DataFrame:
    return stage_trips(read_trips(spark, source_dir, service), service)


def fact_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_trips(staged(spark, source_dir, "green"), staged(spark, source_dir, "yellow"),
                      read_zones(spark, source_dir))


def _publish_staged(spark: SparkSession, source_dir: str, service: str, database: str | None) -> DataFrame:
    return publish_table(spark, staged(spark, source_dir, service), f"stg_{service}_trips", database=database)


def run_stg_green_trips(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish staged green trips as table ``stg_green_trips``."""
    return _publish_staged(spark, source_dir, "green", database)


def run_stg_yellow_trips(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish staged yellow trips as table ``stg_yellow_trips``."""
    return _publish_staged(spark, source_dir, "yellow", database)


def run_dim_zones(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish the zone dimension as table ``dim_zones``."""
    return publish_table(spark, dim_zones(read_zones(spark, source_dir)), "dim_zones",
                         database=database, num_files=1)


def run_fact_trips(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish the fact table ``fact_trips``."""
    return publish_table(spark, fact_from_source(spark, source_dir), "fact_trips", database=database)


def fact_table(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The fact rows that reports read: a published ``table`` when named, else computed from the raw files."""
    return spark.table(table) if table else fact_from_source(spark, source_dir)


def run_monthly_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue mart over the fact table of the raw files."""
    return monthly_zone_revenue(fact_table(spark, source_dir))


def run_duplicate_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids shared by more than one fact row."""
    return duplicate_trip_ids(fact_table(spark, source_dir))


def publish_staging(spark: SparkSession, source_dir: str,
                    database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write both staging tables once; later steps read them instead of re-deduplicating."""
    return (run_stg_green_trips(spark, source_dir, database),
            run_stg_yellow_trips(spark, source_dir, database))


def refresh_mart(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild staging, zone dimension, fact table and revenue mart, then run the data checks.

    Each model is written as a table and the next step reads that table, so
    every step runs once (no recomputation of the deduplication for the fact
    table, the mart or the eleven checks).  Tables are replaced on rerun with
    identical contents.  Returns the mart table.
    """
    from ridelake.plans.audits import staging_quality_report

    green, yellow = publish_staging(spark, source_dir, database)
    zones = read_zones(spark, source_dir)
    run_dim_zones(spark, source_dir, database)
    fact = publish_table(spark, fact_trips(green, yellow, zones), "fact_trips", database=database)
    mart = publish_table(spark, monthly_zone_revenue(fact), "monthly_zone_revenue", database=database)
    report = staging_quality_report(spark, green, yellow, mart, zones, database=database)
    publish_table(spark, report, "data_check_report", database=database, num_files=1)
    return mart


def run_revenue_mart_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The whole mart job; returns the refreshed monthly revenue mart."""
    return refresh_mart(spark, source_dir, database)
