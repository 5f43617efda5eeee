"""Traffic reports over the fact table: fares per mile, trips under way, and trips that could share a cab.

Each report first reduces trips to counts per moment, value or short time
slot, so that the windows that follow see few rows even for the busiest route
or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.quantiles import group_medians
from ridelake.plans.warehouse import fact_table

MAX_WAIT_SECONDS = 300
LONGEST_TRIP_SECONDS = 86_400


def fare_per_mile(fact: DataFrame) -> DataFrame:
    """Median fare per mile of each pickup and dropoff borough pair and month.

    Trips without a distance above zero or without a fare are left out; fares
    that are zero or negative count.
    """
    keys = ["pickup_borough", "dropoff_borough", "month"]
    rates = (fact.where("trip_distance > 0 and fare_amount is not null")
             .select("pickup_borough", "dropoff_borough", F.date_trunc("month", "pickup_datetime").alias("month"),
                     (F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double")).alias("rate")))
    return group_medians(rates, keys, "rate").select(
        *keys, F.col("n").alias("trips"), F.col("median").alias("median_fare_per_mile"))


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """Per service and day: trips under way, the most at one moment, and the first such moment.

    A trip is under way from its pickup until just before its dropoff.  It
    counts on every day that it touches, from midnight on where it began the
    day before.  Trips that last no time or over a day are left out.
    """
    seconds = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 1_000_000
    last_moment = F.col("dropoff_datetime") - F.expr("interval 1 microsecond")
    days = (fact.where((seconds > 0) & (seconds <= LONGEST_TRIP_SECONDS))
            .select("service_type", "pickup_datetime", "dropoff_datetime",
                    F.explode(F.sequence(F.to_date("pickup_datetime"), F.to_date(last_moment))).alias("day")))
    begin = F.greatest("pickup_datetime", F.col("day").cast("timestamp"))
    changes = (days.select("service_type", "day", F.explode(F.array(
                   F.struct(begin.alias("moment"), F.lit(1).alias("change")),
                   F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("service_type", "day", "c.moment")
               .agg(F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("started")))
    so_far = Window.partitionBy("service_type", "day").orderBy("moment")
    return (changes.withColumn("under_way", F.sum("change").over(so_far))
            .groupBy("service_type", "day")
            .agg(F.sum("started").alias("trips"),
                 F.min(F.struct((-F.col("under_way")).alias("fewer"), "moment")).alias("peak"))
            .select("service_type", "day", "trips", (-F.col("peak.fewer")).alias("peak_trips"),
                    F.col("peak.moment").alias("peak_at")))


def shareable_trips_daily(fact: DataFrame, max_wait: int = MAX_WAIT_SECONDS) -> DataFrame:
    """Per pickup date and zone: trips, and those that another trip on the same route could have joined.

    Two trips could share when their pickups lie at most ``max_wait`` seconds
    apart.  Trips are first counted in time slots no longer than that: all
    trips of a slot with several could share, and a trip alone in its slot is
    compared with the nearest trips of the slots before and after.
    """
    route, wait = ["pickup_locationid", "dropoff_locationid"], max_wait * 1_000_000
    time = F.unix_micros("pickup_datetime")
    slots = (fact.groupBy(*route, F.to_date("pickup_datetime").alias("pickup_date"),
                          F.floor(time / max(wait, 1)).alias("slot"))
             .agg(F.count("*").alias("trips"), F.min(time).alias("first"), F.max(time).alias("last")))
    order = Window.partitionBy(*route).orderBy("first")
    near = ((F.col("trips") > 1) | (F.col("first") - F.lag("last").over(order) <= wait)
            | (F.lead("first").over(order) - F.col("last") <= wait))
    return (slots.withColumn("shareable", F.when(near, F.col("trips")).otherwise(0))
            .groupBy("pickup_date", "pickup_locationid")
            .agg(F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable_trips"))
            .withColumn("shareable_share", F.col("shareable_trips") / F.col("trips")))


def run_fare_per_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median fare per mile between boroughs, month by month."""
    return fare_per_mile(fact_table(spark, source_dir))


def run_peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fleet that each service needed on each day."""
    return peak_trips_under_way(fact_table(spark, source_dir))


def run_shareable_trips_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup zone and day that could have shared a cab."""
    return shareable_trips_daily(fact_table(spark, source_dir))
