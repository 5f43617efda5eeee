"""Keeping the monthly revenue mart current as monthly trip files arrive.

Staging keeps one row per vendor and pickup time, whichever file it came in, so
a late file can displace a trip of an earlier month.  Each file month therefore
leaves behind the rows that win within it.  When another month arrives, only
keys that it shares with earlier months can change hands: their former winners
are taken out of the mart's sums and the new ones put in.  Earlier files are
never read again, and of the kept rows only those of the pickup months that the
arrival touches.

The state folder holds, per service, ``file_month=/version=/pickup_month=``
folders of kept rows, and the sums, mart and changes of every version.  A record
of what is current is written last (:mod:`ridelake.operators.versions`).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import MONEY, month_start
from ridelake.operators.sinks import write_parquet
from ridelake.operators.versions import add_record, read_record
from ridelake.plans.warehouse import MART_CHARGES, dedup_trips, fact_trips, type_staging
from ridelake.session import run_folder
from ridelake.sources.tables import TRIP_TIME_COLUMNS, file_month, read_trips, read_zones

MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]
MEANS = {"passenger_count": "avg_montly_passenger_count", "trip_distance": "avg_montly_trip_distance"}
_SUMMED = [column for column, _ in MART_CHARGES] + list(MEANS)
_FOLDERS = ["file_month", "version", "pickup_month"]
_SUMS = ("revenue_zone string, revenue_month timestamp, service_type string, trips bigint, "
         + ", ".join(f"{c}_sum {'bigint' if c == 'passenger_count' else MONEY}, {c}_count bigint" for c in _SUMMED))
_CHANGES = ("file_month string, service_type string, revenue_month timestamp, trips_before bigint, trips_after bigint, "
            f"revenue_before {MONEY}, revenue_after {MONEY}")


def revenue_sums(fact: DataFrame) -> DataFrame:
    """The sums and counts that the mart consists of; unlike its means, they can be added and subtracted."""
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"), month_start("pickup_datetime").alias("revenue_month"),
                         "service_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 *[figure for c in _SUMMED for figure in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]))


def _figures(sums: DataFrame) -> list[str]:
    return [c for c in sums.columns if c not in MART_KEYS]


def negated(sums: DataFrame) -> DataFrame:
    return sums.withColumns({c: -F.col(c) for c in _figures(sums)})


def added(*parts: DataFrame) -> DataFrame:
    """The total of several sets of sums, without groups that have no trip left."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*MART_KEYS).agg(*[F.sum(c).alias(c) for c in _figures(rows)]).where("trips > 0")


def mart_of_sums(sums: DataFrame) -> DataFrame:
    """The monthly revenue mart; a charge that no trip of a group carries is NULL."""
    def known(column: str, value: F.Column) -> F.Column:
        return F.when(F.col(f"{column}_count") > 0, value)

    return sums.select(
        *MART_KEYS, *[known(c, F.col(f"{c}_sum")).alias(name) for c, name in MART_CHARGES],
        F.col("trips").alias("total_monthly_trips"),
        *[known(c, F.col(f"{c}_sum").cast("double") / F.col(f"{c}_count")).alias(name) for c, name in MEANS.items()])


def changed_months(month: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue months whose trips or revenue, over all zones, differ between two sets of sums."""
    sides = before.select("*", F.lit("before").alias("side")).unionByName(after.select("*", F.lit("after").alias("side")))

    def total(side: str, column: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0)).cast(kind)

    return (sides.groupBy("service_type", "revenue_month")
            .agg(*[total(side, column, kind).alias(f"{name}_{side}")
                   for name, column, kind in (("trips", "trips", "bigint"), ("revenue", "total_amount_sum", MONEY))
                   for side in ("before", "after")])
            .where("trips_before != trips_after OR revenue_before != revenue_after")
            .select(F.lit(month).alias("file_month"), "*"))


def _kept_rows(spark: SparkSession, state: str, service: str, raw: T.StructType) -> DataFrame:
    """Rows that won within their file month, of all versions."""
    schema = T.StructType(raw.fields + [T.StructField(c, T.StringType()) for c in _FOLDERS])
    return spark.read.schema(schema).option("basePath", f"{state}/{service}").parquet(f"{state}/{service}")


def _winners(spark: SparkSession, state: str, service: str, raw: DataFrame, month: str, version: str,
             versions: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Staged rows before and after the arrival, for all keys that its file month has or had."""
    pickup, _ = TRIP_TIME_COLUMNS[service]
    pickup_month = F.coalesce(F.date_format(pickup, "yyyy-MM"), F.lit("none"))
    write_parquet(dedup_trips(raw, service).withColumn("pickup_month", pickup_month).hint("rebalance", "pickup_month"),
                  f"{state}/{service}/file_month={month}/version={version}", partition_by=["pickup_month"])
    kept = _kept_rows(spark, state, service, raw.schema)
    arrived = kept.where(F.col("version") == version)
    replaced = kept.where(F.col("version") == versions.get(month, "none"))
    touched = arrived.union(replaced).select("VendorID", pickup, "pickup_month")
    months = [row[0] for row in touched.select("pickup_month").distinct().collect()]  # a row per calendar month
    others = (kept.where(F.col("version").isin([v for m, v in versions.items() if m != month])
                         & F.col("pickup_month").isin(months))
              .join(touched, touched.columns, "left_semi"))
    before, after = (dedup_trips(others.select(raw.columns).union(own.select(raw.columns)), service)
                     for own in (replaced, arrived))
    return type_staging(before, service), type_staging(after, service)


def take_in_month(spark: SparkSession, state: str, month: str, trips: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Bring the mart under ``state`` up to date with file month ``month`` and return the revenue months that changed.

    ``trips`` has that month's raw ``green`` and ``yellow`` rows.  Months may
    come in any order.  One that was taken in before is replaced: the same rows
    change nothing, and corrected ones count instead of the earlier ones.  The
    zone lookup must stay as it was when the state began.
    """
    number, known = read_record(spark, f"{state}/records")
    digest = str(zones.agg(F.sum(F.xxhash64(*zones.columns).cast("decimal(38,0)"))).first()[0])
    if known.get("zones", digest) != digest:
        raise ValueError("the zone lookup has changed; start a new state folder and take in all months again")
    version, versions = uuid.uuid4().hex[:12], known.get("months", {})
    with ThreadPoolExecutor(len(trips)) as pool:
        winners = pool.map(lambda s: _winners(spark, state, s, trips[s], month, version, versions), trips)
        sides = dict(zip(trips, winners))
    before, after = (revenue_sums(fact_trips(sides["green"][side], sides["yellow"][side], zones)) for side in (0, 1))
    earlier = (spark.read.schema(_SUMS).parquet(f"{state}/sums/{known['current']}") if known
               else spark.createDataFrame([], _SUMS))
    write_parquet(added(earlier, after, negated(before)), f"{state}/sums/{version}", num_files=1)
    sums = spark.read.schema(_SUMS).parquet(f"{state}/sums/{version}")
    write_parquet(mart_of_sums(sums), f"{state}/mart/{version}", num_files=1)
    write_parquet(changed_months(month, earlier, sums), f"{state}/changes/{version}", num_files=1)
    add_record(spark, f"{state}/records", {"current": version, "months": versions | {month: version}, "zones": digest}, number)
    return spark.read.schema(_CHANGES).parquet(f"{state}/changes/{version}")


def current_mart(spark: SparkSession, state: str) -> DataFrame:
    """The mart after the last file month that was taken in completely."""
    _, known = read_record(spark, f"{state}/records")
    if not known:
        raise ValueError(f"no month has been taken in under {state}")
    return spark.read.parquet(f"{state}/mart/{known['current']}")


def months_of_files(trips: dict[str, DataFrame]) -> dict[str, list[str]]:
    """The source files of each file month, oldest month first."""
    months: dict[str, list[str]] = {}
    for raw in trips.values():
        for row in raw.select("source_file", file_month().alias("month")).distinct().collect():  # a row per file
            months.setdefault(row.month, []).append(row.source_file)
    return dict(sorted(months.items()))


def run_monthly_mart_update(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Take in all monthly trip files one month after another; return what each changed in the mart.

    Give ``state`` to go on from, and add to, what earlier runs took in.
    """
    trips = {service: read_trips(spark, source_dir, service) for service in ("green", "yellow")}
    state = state or run_folder(spark, "revenue-mart")
    changes = spark.createDataFrame([], _CHANGES)
    for month, files in months_of_files(trips).items():
        arrived = {service: raw.where(F.col("source_file").isin(files)) for service, raw in trips.items()}
        changes = changes.union(take_in_month(spark, state, month, arrived, read_zones(spark, source_dir)))
    return changes
