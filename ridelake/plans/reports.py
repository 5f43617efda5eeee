"""Trip reports: revenue roll-ups, daily and hourly statistics, route rankings.

Every report is an aggregate over whole tables.  Aggregates use Spark's hash
aggregation with map-side partial aggregation, so a hot pickup zone or base is
pre-reduced inside every task before the shuffle.  Zone names come from the
zone lookup through a size-checked broadcast join.  Ratios that need a total
per group (shares) are computed with a window over the already-aggregated rows,
which are small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import base_id, location_label, month_start
from ridelake.operators.joins import dimension, prefixed
from ridelake.operators.sinks import write_parquet
from ridelake.plans.warehouse import fact_table, monthly_zone_revenue
from ridelake.session import run_folder, ship_package
from ridelake.sources.tables import TRIP_TIME_COLUMNS, read_trips, read_zones

REVENUE_CUTOFF = "2020-01-01 00:00:00"


def exact_sum(col: str) -> F.Column:
    """Sum of a double column computed exactly (as decimal), returned as double.

    A plain double sum depends on the order rows arrive in; the decimal sum
    does not, so reruns and different partitionings agree bit for bit.
    """
    return F.sum(F.col(col).cast("decimal(38,9)")).cast("double")


def exact_mean(col: str) -> F.Column:
    """Mean of the non-NULL values of a double column, order independent."""
    return (F.sum(F.col(col).cast("decimal(38,9)")).cast("double") / F.count(col))


def day_start(ts: str) -> F.Column:
    return F.to_timestamp(F.lit(ts))


def with_service_times(raw: DataFrame, service: str) -> DataFrame:
    """Raw trips with the service's pickup/dropoff columns renamed to common names."""
    pickup, dropoff = TRIP_TIME_COLUMNS[service]
    return (raw.withColumnRenamed(pickup, "pickup_datetime")
               .withColumnRenamed(dropoff, "dropoff_datetime")
               .withColumn("service_type", F.lit(service)))


def report_folder(spark: SparkSession, name: str) -> str:
    """A new folder, so that earlier results can still be read."""
    return run_folder(spark, name)


# ---------------------------------------------------------------------------
# Reports over the fact table.


def borough_flow_daily(fact: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup date, service and borough pair."""
    return (fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type",
                         "pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))


def service_share_by_zone_month(fact: DataFrame) -> DataFrame:
    """Green and yellow trips side by side per pickup zone and month."""
    counts = (fact.groupBy("pickup_locationid", month_start("pickup_datetime").alias("revenue_month"))
              .agg(F.first("pickup_zone", ignorenulls=True).alias("pickup_zone"),
                   F.count_if(F.col("service_type") == "Green").alias("green_trips"),
                   F.count_if(F.col("service_type") == "Yellow").alias("yellow_trips")))
    return counts.select(
        "pickup_locationid", "revenue_month", "pickup_zone", "green_trips", "yellow_trips",
        (F.col("green_trips") / (F.col("green_trips") + F.col("yellow_trips"))).alias("green_share"))


def trip_duration_profile(fact: DataFrame) -> DataFrame:
    """Duration statistics per service and pickup borough; implausible trips counted apart."""
    seconds = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / F.lit(1_000_000.0)
    plausible = (seconds > 0) & (seconds <= 86400)
    return (fact.withColumn("_seconds", seconds).withColumn("_ok", plausible)
            .groupBy("service_type", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(~F.col("_ok")).alias("implausible_trips"),
                 (F.avg(F.when(F.col("_ok"), F.col("_seconds"))) / 60).alias("mean_minutes"),
                 (F.max(F.when(F.col("_ok"), F.col("_seconds"))) / 60).alias("max_minutes")))


def payment_mix_monthly(fact: DataFrame) -> DataFrame:
    """Monthly trips and revenue per payment description, with each one's share of trips."""
    counts = (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"),
                           "payment_type_description")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    month = Window.partitionBy("service_type", "revenue_month")
    return counts.withColumn("trip_share", F.col("trips") / F.sum("trips").over(month))


def zone_revenue_mom_change(mart: DataFrame) -> DataFrame:
    """Month-over-month change of total revenue per zone name and service."""
    series = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(series)
    prev_revenue = F.lag("revenue_monthly_total_amount").over(series)
    out = mart.select(
        "revenue_zone", "revenue_month", "service_type",
        F.col("revenue_monthly_total_amount").alias("revenue"),
        F.when(prev_month == F.add_months(F.col("revenue_month"), -1), prev_revenue)
        .alias("previous_revenue"))
    return out.withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(38,9)"))


# ---------------------------------------------------------------------------
# Reports over raw trips.


def monthly_location_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Monthly revenue per pickup location id and service over raw rows (no dedup)."""
    charges = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "total_amount", "congestion_surcharge"]
    names = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "total_amount", "congestion_surcharge"]
    cols = ["PULocationID", "pickup_datetime", "service_type", "passenger_count",
            "trip_distance"] + charges
    trips = (with_service_times(green, "green").select(*cols)
             .unionByName(with_service_times(yellow, "yellow").select(*cols)))
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          month_start("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(*[exact_sum(c).alias(f"revenue_monthly_{n}") for c, n in zip(charges, names)],
                 exact_mean("passenger_count").alias("avg_montly_passenger_count"),
                 exact_mean("trip_distance").alias("avg_montly_trip_distance")))


def hourly_zone_revenue(raw: DataFrame, service: str, since: str = REVENUE_CUTOFF) -> DataFrame:
    """Hourly revenue and trip records per pickup zone id, from ``since`` on."""
    pickup, _ = TRIP_TIME_COLUMNS[service]
    return (raw.filter(F.col(pickup) >= day_start(since))
            .groupBy(F.date_trunc("hour", pickup).alias("hour"), F.col("PULocationID").alias("zone"))
            .agg(exact_sum("total_amount").alias("amount"),
                 F.count(F.lit(1)).alias("number_records")))


def hourly_service_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame,
                              zones: DataFrame) -> DataFrame:
    """Green and yellow hourly revenue side by side, labelled with the zone.

    Both inputs are aggregates hash-partitioned on (hour, zone), so the full
    outer join reuses that partitioning and adds no shuffle of its own.
    """
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, ["hour", "zone"], "full")
    labels = dimension(zones.select(F.col("LocationID").alias("locationid"),
                                    F.col("Borough").alias("borough"), F.col("Zone").alias("zone_name"),
                                    "service_zone"))
    joined = both.join(labels, both["zone"] == labels["locationid"], "inner")
    return joined.select("hour", "locationid", "borough", F.col("zone_name").alias("zone"),
                         "service_zone", "green_amount", "green_number_records", "yellow_amount",
                         "yellow_number_records")


def hourly_revenue_declared(green: DataFrame, since: str = REVENUE_CUTOFF) -> DataFrame:
    """Green hourly revenue with the exact schema hour timestamp, zone int, revenue double, count int."""
    hourly = hourly_zone_revenue(green, "green", since)
    schema = T.StructType([
        T.StructField("hour", T.TimestampType()), T.StructField("zone", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()), T.StructField("count", T.IntegerType())])
    return hourly.select(F.col("hour"), F.col("zone").cast("int").alias("zone"),
                         F.col("amount").alias("revenue"),
                         F.col("number_records").cast("int").alias("count")).to(schema)


def trips_with_locations(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow trips labelled ``Borough / Zone`` at both ends, with the dropoff day."""
    labels = dimension(zones.select(F.col("LocationID").alias("id"),
                                    location_label("Borough", "Zone").alias("label")))
    pu, do = prefixed(labels, "pu_"), prefixed(labels, "do_")
    joined = (yellow.join(pu, yellow["PULocationID"] == pu["pu_id"], "inner")
              .join(do, yellow["DOLocationID"] == do["do_id"], "inner"))
    return joined.select(F.col("tpep_pickup_datetime").alias("pickup_datetime"),
                         F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
                         "total_amount", F.col("pu_label").alias("pickup_loc"),
                         F.col("do_label").alias("dropoff_loc"),
                         F.date_trunc("day", "tpep_dropoff_datetime").alias("dropoff_day"))


def daily_dropoff_stats(yellow: DataFrame) -> DataFrame:
    """Trips and maxima per dropoff day, busiest day first."""
    return (yellow.groupBy(F.to_date("tpep_dropoff_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.max("total_amount").alias("max_total_amount"),
                 F.max("passenger_count").alias("max_passenger_count"))
            .orderBy(F.desc("trips"), F.asc("day")))


def daily_location_stats(yellow: DataFrame) -> DataFrame:
    """Trips and maxima per dropoff day and dropoff location, ranked by trips."""
    return (yellow.groupBy(F.to_date("tpep_dropoff_datetime").alias("day"), "DOLocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.max("total_amount").alias("max_total_amount"),
                 F.max("passenger_count").alias("max_passenger_count"))
            .orderBy(F.desc("trips"), F.asc("day"), F.asc_nulls_last("DOLocationID")))


def day_range(ts_col: str, first: str, last: str | None = None) -> F.Column:
    """``ts_col`` within the UTC dates ``first`` to ``last`` inclusive, as a pushable range."""
    last = last or first
    end = (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat()
    return (F.col(ts_col) >= F.to_timestamp(F.lit(first))) & (F.col(ts_col) < F.to_timestamp(F.lit(end)))


def trips_on_day(yellow: DataFrame, day: str = "2020-01-15") -> DataFrame:
    """Number of yellow trips that started on ``day`` (UTC)."""
    return yellow.filter(day_range("tpep_pickup_datetime", day)).agg(F.count(F.lit(1)).alias("trips"))


def largest_tip_by_day(yellow: DataFrame) -> DataFrame:
    """Largest tip per pickup day, highest first."""
    return (yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("day"))
            .agg(F.max("tip_amount").alias("max_tip"))
            .orderBy(F.desc_nulls_last("max_tip"), F.asc("day")))


def popular_destinations(yellow: DataFrame, zones: DataFrame, zone_name: str = "Brook Yards South",
                         day: str = "2020-01-14") -> DataFrame:
    """Dropoff zones ranked by trips for pickups in one named zone on one day."""
    origin = dimension(zones.filter(F.col("Zone") == zone_name).select(F.col("LocationID").alias("o_id")))
    dest = dimension(zones.select(F.col("LocationID").alias("d_id"), F.col("Zone").alias("dst")))
    trips = yellow.filter(day_range("tpep_pickup_datetime", day))
    joined = (trips.join(origin, trips["PULocationID"] == origin["o_id"], "left_semi")
              .join(dest, trips["DOLocationID"] == dest["d_id"], "inner"))
    return (joined.groupBy("dst").agg(F.count("dst").alias("trips"))
            .orderBy(F.desc("trips"), F.asc_nulls_last("dst")))


def priciest_routes(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff zone-name pairs by mean total amount, priciest first."""
    names = dimension(zones.select(F.col("LocationID").alias("id"), F.col("Zone").alias("name")))
    pu, do = prefixed(names, "pu_"), prefixed(names, "do_")
    joined = (yellow.join(pu, yellow["PULocationID"] == pu["pu_id"], "inner")
              .join(do, yellow["DOLocationID"] == do["do_id"], "inner"))
    return (joined.groupBy(F.col("pu_name").alias("pickup_zone"), F.col("do_name").alias("dropoff_zone"))
            .agg(exact_mean("total_amount").alias("price"))
            .orderBy(F.desc_nulls_last("price"), F.asc_nulls_last("pickup_zone"),
                     F.asc_nulls_last("dropoff_zone")))


def weekday_hour_profile(spark: SparkSession, yellow: DataFrame, year: int = 2020) -> DataFrame:
    """Yellow volume and mean total by ISO weekday (1 = Monday) and hour for one year."""
    weekday = (F.weekday("tpep_pickup_datetime") + 1)
    trips = yellow.filter(day_range("tpep_pickup_datetime", f"{year}-01-01", f"{year}-12-31"))
    counts = (trips.groupBy(weekday.cast("int").alias("weekday"),
                            F.hour("tpep_pickup_datetime").cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips"), exact_mean("total_amount").alias("mean_total_amount")))
    calendar = (spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(f"{year}-01-01")),
                                                            F.to_date(F.lit(f"{year}-12-31")))).alias("d"))
                .groupBy((F.weekday("d") + 1).cast("int").alias("weekday"))
                .agg(F.count(F.lit(1)).alias("days")))
    # The calendar has one row per weekday.
    return (counts.join(F.broadcast(calendar), "weekday")
            .select("weekday", "hour", "trips", "mean_total_amount",
                    (F.col("trips") / F.col("days")).alias("trips_per_day")))


def rolling_7day_zone_trips(yellow: DataFrame) -> DataFrame:
    """Daily pickups per zone, the trailing seven-day total and the zone's share of the day."""
    daily = (yellow.groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips")))
    day_number = F.unix_date("pickup_date")
    trailing = Window.partitionBy("PULocationID").orderBy(day_number).rangeBetween(-6, 0)
    same_day = Window.partitionBy("pickup_date")
    return daily.select("PULocationID", "pickup_date", "trips",
                        F.sum("trips").over(trailing).alias("trips_7d"),
                        (F.col("trips") / F.sum("trips").over(same_day)).alias("share_of_day"))


def cross_service_daily_volume(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Daily trip counts of the three services side by side."""
    days = (yellow.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), F.lit("yellow").alias("s"))
            .unionByName(green.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), F.lit("green").alias("s")))
            .unionByName(fhv.select(F.to_date("pickup_datetime").alias("pickup_date"), F.lit("fhv").alias("s"))))
    counts = days.groupBy("pickup_date").agg(
        *[F.count_if(F.col("s") == s).alias(s) for s in ("yellow", "green", "fhv")])
    return counts.withColumn("total", F.col("yellow") + F.col("green") + F.col("fhv"))


def fhv_base_monthly_volume(fhv: DataFrame) -> DataFrame:
    """For-hire trips and shared requests per license, base and month, with the base's share."""
    counts = (fhv.groupBy("hvfhs_license_num", "dispatching_base_num",
                          month_start("pickup_datetime").alias("pickup_month"))
              .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared_requests")))
    per_license = Window.partitionBy("hvfhs_license_num", "pickup_month")
    return counts.withColumn("base_share", F.col("trips") / F.sum("trips").over(per_license))


def tip_rate_by_zone(yellow: DataFrame) -> DataFrame:
    """Card tipping per pickup zone: mean tip/fare and share of card trips without a tip."""
    card = yellow.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                         & F.col("tip_amount").isNotNull())
    return card.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("mean_tip_rate"),
        F.avg((F.col("tip_amount") == 0).cast("double")).alias("zero_tip_share"))


def fhv_base_id_tag(fhv: DataFrame) -> DataFrame:
    """For-hire trips tagged with the base id derived from the dispatching base number."""
    return fhv.select(base_id("dispatching_base_num").alias("base_id"),
                      F.to_date("pickup_datetime").alias("pickup_date"),
                      F.to_date("dropoff_datetime").alias("dropoff_date"),
                      "PULocationID", "DOLocationID")


def distance_times_five(distance: pd.Series) -> pd.Series:
    """Stand-in duration model: five minutes per unit of distance."""
    return distance * 5


def batch_duration_scoring(green: DataFrame,
                           predictor: Callable[[pd.Series], pd.Series] = distance_times_five) -> DataFrame:
    """Score every green trip with ``predictor`` applied to Arrow batches.

    Only the five needed columns cross into Python; each task streams its
    partition through ``predictor`` one Arrow batch at a time.
    """
    ship_package(green.sparkSession)
    cols = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]
    schema = T.StructType([f for f in green.select(*cols).schema.fields]
                          + [T.StructField("predicted_duration", T.DoubleType())])

    def score(batches):
        for batch in batches:
            batch["predicted_duration"] = predictor(batch["trip_distance"]).astype("float64")
            yield batch

    return green.select(*cols).mapInPandas(score, schema)


def fhv_trip_duration_profile(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire durations per license and pickup borough (NULL when the pickup zone is unknown).

    A trip is plausible when 0 < duration <= 1 day; implausible trips are
    counted apart and left out of the mean and maximum.
    """
    boroughs = dimension(zones.select(F.col("LocationID").alias("_id"), F.col("Borough").alias("pickup_borough")))
    seconds = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / F.lit(1_000_000.0)
    trips = (fhv.join(boroughs, fhv["PULocationID"] == boroughs["_id"], "left")
             .withColumn("_seconds", seconds)
             .withColumn("_ok", (F.col("_seconds") > 0) & (F.col("_seconds") <= 86400)))
    return (trips.groupBy("hvfhs_license_num", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(~F.col("_ok")).alias("implausible_trips"),
                 (F.avg(F.when(F.col("_ok"), F.col("_seconds"))) / 60).alias("mean_minutes"),
                 (F.max(F.when(F.col("_ok"), F.col("_seconds"))) / 60).alias("max_minutes")))


AIRPORT_SERVICE_ZONE = "Airports"


def airport_trip_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly fact trips per service and the share starting or ending in an airport zone."""
    airports = dimension(zones.filter(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
                         .select(F.col("LocationID").alias("_airport")))
    tagged = (fact.join(airports.withColumnRenamed("_airport", "_pu"),
                        fact["pickup_locationid"] == F.col("_pu"), "left")
              .join(airports.withColumnRenamed("_airport", "_do"),
                    fact["dropoff_locationid"] == F.col("_do"), "left"))
    airport = F.col("_pu").isNotNull() | F.col("_do").isNotNull()
    counts = (tagged.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
              .agg(F.count(F.lit(1)).alias("trips"), F.count_if(airport).alias("airport_trips")))
    return counts.withColumn("airport_share", F.col("airport_trips") / F.col("trips"))


def common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Columns present in both inputs, in the left input's order (names compared exactly)."""
    right_names = set(right.columns)
    return [c for c in left.columns if c in right_names]


def trips_view(green: DataFrame, yellow: DataFrame, name: str = "trips_data") -> DataFrame:
    """Both services' raw trips on their shared columns, tagged and registered as a temporary view."""
    g, y = with_service_times(green, "green"), with_service_times(yellow, "yellow")
    shared = common_columns(g, y)
    trips = g.select(*shared).unionByName(y.select(*shared))
    trips.createOrReplaceTempView(name)
    return trips


SERVICE_TRIP_COUNTS_QUERY = "SELECT service_type, count(1) AS trips FROM trips_data GROUP BY service_type"


def service_trip_counts(spark: SparkSession, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw trips per service, answered by Spark SQL over the registered trip view."""
    trips_view(green, yellow, "trips_data")
    return spark.sql(SERVICE_TRIP_COUNTS_QUERY)


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Rows in each physical partition of ``df`` (partitions without rows are absent)."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# Jobs over a source directory.


def run_borough_flow_daily(spark, source_dir):
    """Daily fact trips and revenue per service and borough pair."""
    return borough_flow_daily(fact_table(spark, source_dir))


def run_service_share_by_zone_month(spark, source_dir):
    """Green and yellow fact trips per pickup zone and month, with the green share."""
    return service_share_by_zone_month(fact_table(spark, source_dir))


def run_trip_duration_profile(spark, source_dir):
    """Fact trip durations per service and pickup borough."""
    return trip_duration_profile(fact_table(spark, source_dir))


def run_payment_mix_monthly(spark, source_dir):
    """Monthly fact trips and revenue per payment description and service."""
    return payment_mix_monthly(fact_table(spark, source_dir))


def run_zone_revenue_mom_change(spark, source_dir):
    """Month-over-month change of the mart's total revenue per zone and service."""
    return zone_revenue_mom_change(monthly_zone_revenue(fact_table(spark, source_dir)))


def run_monthly_location_revenue(spark, source_dir, destination: str | None = None):
    """Write the report as Parquet in at most two files and return it read back."""
    destination = destination or report_folder(spark, "monthly_location_revenue")
    report = monthly_location_revenue(read_trips(spark, source_dir, "green"),
                                      read_trips(spark, source_dir, "yellow"))
    write_parquet(report, destination, num_files=2)
    return spark.read.parquet(destination)


def run_hourly_zone_revenue(spark, source_dir, destination: str | None = None):
    """Write each service's hourly report under ``destination/<service>`` and return both."""
    destination = destination or report_folder(spark, "hourly_zone_revenue")
    parts = []
    for service in ("green", "yellow"):
        path = f"{destination}/{service}"
        write_parquet(hourly_zone_revenue(read_trips(spark, source_dir, service), service), path)
        parts.append(spark.read.parquet(path).select(F.lit(service).alias("service_type"), "*"))
    return parts[0].unionByName(parts[1])


def run_hourly_service_comparison(spark, source_dir, destination: str | None = None):
    """Write the side-by-side report in ten files and return it read back."""
    destination = destination or report_folder(spark, "hourly_service_comparison")
    report = hourly_service_comparison(
        hourly_zone_revenue(read_trips(spark, source_dir, "green"), "green"),
        hourly_zone_revenue(read_trips(spark, source_dir, "yellow"), "yellow"),
        read_zones(spark, source_dir))
    write_parquet(report, destination, num_files=10)
    return spark.read.parquet(destination)


def run_hourly_revenue_declared(spark, source_dir):
    """Green hourly revenue per zone with the declared schema (hour, zone, revenue, count)."""
    return hourly_revenue_declared(read_trips(spark, source_dir, "green"))


def run_trips_with_locations(spark, source_dir):
    """Yellow trips labelled ``Borough / Zone`` at both ends, with the dropoff day."""
    return trips_with_locations(read_trips(spark, source_dir, "yellow"), read_zones(spark, source_dir))


def run_daily_dropoff_stats(spark, source_dir):
    """Yellow trips and maxima per dropoff day, busiest first."""
    return daily_dropoff_stats(read_trips(spark, source_dir, "yellow"))


def run_daily_location_stats(spark, source_dir):
    """Yellow trips and maxima per dropoff day and location, busiest first."""
    return daily_location_stats(read_trips(spark, source_dir, "yellow"))


def run_trips_on_day(spark, source_dir, day: str = "2020-01-15"):
    """Yellow trips that started on ``day``."""
    return trips_on_day(read_trips(spark, source_dir, "yellow"), day)


def run_largest_tip_by_day(spark, source_dir):
    """Largest yellow tip per pickup day, highest first."""
    return largest_tip_by_day(read_trips(spark, source_dir, "yellow"))


def run_popular_destinations(spark, source_dir, zone_name: str = "Brook Yards South",
                             day: str = "2020-01-14"):
    """Dropoff zones ranked by trips from one named pickup zone on one day."""
    return popular_destinations(read_trips(spark, source_dir, "yellow"), read_zones(spark, source_dir),
                                zone_name, day)


def run_priciest_routes(spark, source_dir):
    """Yellow zone-name pairs ranked by mean total amount."""
    return priciest_routes(read_trips(spark, source_dir, "yellow"), read_zones(spark, source_dir))


def run_weekday_hour_profile(spark, source_dir, year: int = 2020):
    """Yellow volume and mean total per weekday and hour of one year."""
    return weekday_hour_profile(spark, read_trips(spark, source_dir, "yellow"), year)


def run_rolling_7day_zone_trips(spark, source_dir):
    """Daily yellow pickups per zone with the trailing seven-day total."""
    return rolling_7day_zone_trips(read_trips(spark, source_dir, "yellow"))


def run_cross_service_daily_volume(spark, source_dir):
    """Daily trips of the yellow, green and for-hire services side by side."""
    return cross_service_daily_volume(read_trips(spark, source_dir, "yellow"),
                                      read_trips(spark, source_dir, "green"),
                                      read_trips(spark, source_dir, "fhv"))


def run_fhv_base_monthly_volume(spark, source_dir):
    """For-hire trips and shared requests per license, base and month."""
    return fhv_base_monthly_volume(read_trips(spark, source_dir, "fhv"))


def run_tip_rate_by_zone(spark, source_dir):
    """Card tipping per yellow pickup zone."""
    return tip_rate_by_zone(read_trips(spark, source_dir, "yellow"))


def run_fhv_base_id_tag(spark, source_dir):
    """For-hire trips tagged with the base id of their dispatching base."""
    return fhv_base_id_tag(read_trips(spark, source_dir, "fhv"))


def run_batch_duration_scoring(spark, source_dir):
    """Green trips scored in Arrow batches by the stand-in duration model."""
    return batch_duration_scoring(read_trips(spark, source_dir, "green"))


def run_service_trip_counts(spark, source_dir):
    """Raw trips per service through Spark SQL over a registered view."""
    return service_trip_counts(spark, read_trips(spark, source_dir, "green"), read_trips(spark, source_dir, "yellow"))


def run_partition_row_counts(spark, source_dir):
    """Rows per physical partition of the green trip scan."""
    return partition_row_counts(read_trips(spark, source_dir, "green"))


def run_fhv_trip_duration_profile(spark, source_dir):
    """For-hire trip durations per license and pickup borough."""
    return fhv_trip_duration_profile(read_trips(spark, source_dir, "fhv"), read_zones(spark, source_dir))


def run_airport_trip_share(spark, source_dir):
    """Monthly fact trips per service and the share touching an airport zone."""
    return airport_trip_share(fact_table(spark, source_dir), read_zones(spark, source_dir))
