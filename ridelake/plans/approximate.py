"""Approximate summaries: fare quantiles, distinct bases per day, busiest routes.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``); both are
partial aggregates, so each task summarises its rows and only small sketches
are shuffled, whatever the skew of the grouping keys.  The busiest routes are
counted exactly: the number of distinct routes is bounded by the square of the
zone count, so the partially aggregated counts are as small as a sketch and
need no error allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.tables import file_month, read_trips

QUANTILES = [0.5, 0.9, 0.99]
# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fare_quantiles(raw: DataFrame, service: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per file month, with the exact fare count."""
    q = F.percentile_approx("fare_amount", QUANTILES, QUANTILE_ACCURACY)
    return (raw.groupBy(F.lit(service).alias("service_type"), file_month().alias("file_month"))
            .agg(F.count("fare_amount").alias("fares"), q.alias("_q"))
            .select("service_type", "file_month", "fares",
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_daily_distinct_bases(fhv: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Trips and an estimate of distinct dispatching bases per pickup date."""
    return (fhv.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("dispatching_base_num", rsd).alias("distinct_bases")))


def top_routes(yellow: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup, dropoff) location pairs with their trip counts."""
    return (yellow.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("estimated_trips"))
            .orderBy(F.desc("estimated_trips"), F.asc_nulls_last("PULocationID"),
                     F.asc_nulls_last("DOLocationID"))
            .limit(k))


def run_approx_fare_quantiles(spark, source_dir):
    """Approximate fare quantiles per service and file month, with exact fare counts."""
    parts = [approx_fare_quantiles(read_trips(spark, source_dir, s), s) for s in ("yellow", "green")]
    return parts[0].unionByName(parts[1])


def run_approx_daily_distinct_bases(spark, source_dir):
    """For-hire trips and an estimate of distinct dispatching bases per day."""
    return approx_daily_distinct_bases(read_trips(spark, source_dir, "fhv"))


def run_approx_top_routes(spark, source_dir):
    """The twenty busiest yellow pickup-dropoff location pairs."""
    return top_routes(read_trips(spark, source_dir, "yellow"))
