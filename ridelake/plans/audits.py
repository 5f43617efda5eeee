"""Audits of the raw inputs and the 11 declared data checks.

Audits read each raw table once and answer with aggregates: rows that arrived in
the wrong monthly file, rows staging drops, totals that disagree with their
charges, orphan zone ids, invalid payment codes, NULL shares and the schema of
every table.  The data checks run on the staged models and the revenue mart
and keep every failing value in a table for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import ACCEPTED_PAYMENT_TYPES
from ridelake.operators import quality
from ridelake.operators.inference import COUNTS, column_types
from ridelake.operators.joins import dimension
from ridelake.operators.sinks import publish_table
from ridelake.plans.warehouse import dedup_trips, fact_trips, monthly_zone_revenue
from ridelake.sources.fhv_csv import FHV_CSV_FIELDS, FHV_CSV_HEADER, cleaned_fields
from ridelake.sources.tables import (
    TRIP_TIME_COLUMNS,
    file_month,
    read_raw,
    read_trips,
    read_zones,
    table_path,
)

CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
           "improvement_surcharge", "congestion_surcharge"]


def stray_month_rows(raw: DataFrame, service: str) -> DataFrame:
    """Per file: rows, and rows whose UTC pickup month differs from the file's month."""
    pickup, _ = TRIP_TIME_COLUMNS[service]
    stray = F.date_format(pickup, "yyyy-MM") != file_month()
    return (raw.withColumn("_stray", stray)
            .groupBy(F.lit(service).alias("service_type"), "source_file")
            .agg(F.count(F.lit(1)).alias("file_rows"),
                 F.count_if("_stray").alias("stray_rows"),
                 F.min(F.when(F.col("_stray"), F.col(pickup))).alias("earliest_stray"),
                 F.max(F.when(F.col("_stray"), F.col(pickup))).alias("latest_stray")))


def dedup_loss_by_month(raw: DataFrame, service: str) -> DataFrame:
    """Per file: raw rows, vendorless rows, rows staging keeps and surplus duplicates."""
    totals = (raw.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count_if(F.col("VendorID").isNull()).alias("no_vendor_rows")))
    kept = dedup_trips(raw, service).groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = totals.join(kept, "source_file", "left").fillna(0, ["staged_rows"])
    return joined.select(
        F.lit(service).alias("service_type"), "source_file", "raw_rows", "no_vendor_rows", "staged_rows",
        (F.col("raw_rows") - F.col("no_vendor_rows") - F.col("staged_rows")).alias("duplicate_rows"))


def fare_consistency_audit(raw: DataFrame, service: str) -> DataFrame:
    """Per file: rows whose total is NULL or differs from the sum of charges by over 0.005.

    Charges are added as exact decimals so a half-cent boundary is judged exactly.
    """
    parts = CHARGES + (["ehail_fee"] if service == "green" else [])
    money = "decimal(24,9)"  # sums of ten such values keep all nine decimals
    charges = sum((F.coalesce(F.col(c).cast(money), F.lit(0).cast(money)) for c in parts[1:]),
                  F.coalesce(F.col(parts[0]).cast(money), F.lit(0).cast(money)))
    total = F.col("total_amount").cast(money)
    diff = total - charges
    mismatch = total.isNull() | (F.abs(diff) > F.lit(0.005).cast(money))
    return (raw.withColumn("_mismatch", mismatch).withColumn("_diff", diff)
            .groupBy(F.lit(service).alias("service_type"), "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("_mismatch").alias("mismatched_rows"),
                 F.coalesce(F.sum(F.when(F.col("_mismatch"), F.col("_diff"))).cast("double"),
                            F.lit(0.0)).alias("net_difference")))


def trips_missing_vendor(raw: DataFrame, service: str) -> DataFrame:
    """Per file with any: raw rows without a vendor."""
    return (raw.filter(F.col("VendorID").isNull())
            .groupBy(F.lit(service).alias("service_type"), "source_file")
            .agg(F.count(F.lit(1)).alias("rows")))


def orphan_zone_references(raw: DataFrame, service: str, zones: DataFrame) -> DataFrame:
    """Non-NULL pickup/dropoff ids missing from the zone lookup, with trip counts.

    Each table is scanned once: both roles are unpivoted from the same rows and
    anti-joined against the broadcast lookup.
    """
    roles = raw.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")))).alias("r"))
    ids = roles.select("r.role", "r.location_id").filter(F.col("location_id").isNotNull())
    known = dimension(zones.select(F.col("LocationID").alias("location_id")))
    return (ids.join(known, "location_id", "left_anti")
            .groupBy(F.lit(service).alias("service_type"), "role", "location_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def invalid_payment_codes(raw: DataFrame, service: str) -> DataFrame:
    """Non-NULL payment codes outside 1 to 6, with counts."""
    return (raw.filter(F.col("payment_type").isNotNull() & ~F.col("payment_type").between(1, 6))
            .groupBy(F.lit(service).alias("service_type"), "payment_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def column_null_profile(table: DataFrame, table_name: str) -> DataFrame:
    """NULL count and share of every column, from one aggregate pass; an empty table has no shares."""
    cols = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("c"))
    return stacked.select(F.lit(table_name).alias("table_name"), "c.column_name",
                          F.col("_rows").alias("rows"), "c.null_count",
                          F.try_divide("c.null_count", "_rows").alias("null_share"))


def table_schema_report(spark: SparkSession, source_dir: str, tables: list[str]) -> DataFrame:
    """Position, name, type and nullability of every column of each table, as read."""
    rows = []
    for name in tables:
        schema = spark.read.parquet(table_path(source_dir, name)).schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.nullable))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# The 11 declared data checks.


def staging_checks(zones: DataFrame) -> list[quality.Check]:
    """The declared checks on both staging models and the revenue mart."""
    ids = zones.select("LocationID")
    checks: list[quality.Check] = []
    for model, dropoff_severity in (("stg_green_trips", "error"), ("stg_yellow_trips", "warn")):
        checks += [
            quality.Check(model, "tripid", "unique", "warn"),
            quality.Check(model, "tripid", "not_null", "warn"),
            quality.Check(model, "pickup_locationid", "relationships", "warn", ids),
            quality.Check(model, "dropoff_locationid", "relationships", dropoff_severity, ids),
            quality.Check(model, "payment_type", "accepted_values", "warn", ACCEPTED_PAYMENT_TYPES),
        ]
    return [*checks, quality.Check("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error")]


def staging_quality_report(spark: SparkSession, stg_green: DataFrame, stg_yellow: DataFrame,
                           mart: DataFrame, zones: DataFrame, failures_table: str = "data_check_failures",
                           database: str | None = None) -> DataFrame:
    """Run the checks, keep failing values in ``failures_table`` and grade each check."""
    models = {"stg_green_trips": stg_green, "stg_yellow_trips": stg_yellow, "monthly_zone_revenue": mart}
    checks = staging_checks(zones)
    failures = publish_table(spark, quality.failures(models, checks), failures_table, database=database)
    return quality.report(spark, checks, failures)


# ---------------------------------------------------------------------------
# Jobs over a source directory.

RAW_TRIP_SERVICES = ("yellow", "green")


def csv_schema_drift(lines: DataFrame) -> DataFrame:
    """The type of each column in each for-hire CSV file, and whether it differs between files.

    Columns without any value (``void``) fit every type and don't count as a difference.
    """
    types = column_types(cleaned_fields(lines), "fields", FHV_CSV_FIELDS, ["source_file"])
    known = F.when(F.col("inferred_type") != "void", F.col("inferred_type"))
    files = Window.partitionBy("position")  # a row per file
    return types.select(
        "source_file", "position", F.get(F.split(F.lit(FHV_CSV_HEADER), ","), F.col("position") - 1).alias("column_name"),
        "inferred_type", *COUNTS, F.coalesce(F.min(known).over(files) != F.max(known).over(files), F.lit(False)).alias("drifts"))


def _per_service(spark, source_dir, fn, services=RAW_TRIP_SERVICES) -> DataFrame:
    parts = [fn(read_trips(spark, source_dir, s), s) for s in services]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_stray_month_rows(spark, source_dir):
    """Rows per monthly file whose pickup month differs from the file's month, both services."""
    return _per_service(spark, source_dir, stray_month_rows)


def run_dedup_loss_by_month(spark, source_dir):
    """Per monthly file: raw rows, vendorless rows, rows staging keeps and surplus duplicates."""
    return _per_service(spark, source_dir, dedup_loss_by_month)


def run_fare_consistency_audit(spark, source_dir):
    """Per monthly file: trips whose total disagrees with the sum of their charges."""
    return _per_service(spark, source_dir, fare_consistency_audit)


def run_trips_missing_vendor(spark, source_dir):
    """Per monthly file: raw trips without a vendor."""
    return _per_service(spark, source_dir, trips_missing_vendor)


def run_invalid_payment_codes(spark, source_dir):
    """Payment codes outside 1 to 6 in raw green and yellow trips, with counts."""
    return _per_service(spark, source_dir, invalid_payment_codes)


def run_orphan_zone_references(spark, source_dir):
    """Pickup and dropoff ids of all three services that the zone lookup lacks."""
    zones = read_zones(spark, source_dir)
    return _per_service(spark, source_dir, lambda raw, s: orphan_zone_references(raw, s, zones),
                        services=("yellow", "green", "fhv"))


RAW_TABLE_NAMES = ["yellow_trips", "green_trips", "fhv_trips", "fhv_csv_lines", "taxi_zones",
                   "ride_messages"]


def run_csv_schema_drift(spark, source_dir):
    """Inferred column types of every for-hire CSV file, before their months are read together."""
    return csv_schema_drift(read_raw(spark, source_dir, "fhv_csv_lines"))


def run_column_null_profile(spark, source_dir):
    """NULL count and share of every column of the six raw tables."""
    parts = [column_null_profile(read_raw(spark, source_dir, t), t) for t in RAW_TABLE_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_table_schema_report(spark, source_dir):
    """Position, name, type and nullability of every column of the six raw tables."""
    return table_schema_report(spark, source_dir, RAW_TABLE_NAMES)


def run_staging_quality_report(spark, source_dir, database: str | None = None):
    """Publish the staging tables, then grade the checks on them and their mart."""
    from ridelake.plans.warehouse import publish_staging

    zones = read_zones(spark, source_dir)
    green, yellow = publish_staging(spark, source_dir, database)
    mart = monthly_zone_revenue(fact_trips(green, yellow, zones))
    return staging_quality_report(spark, green, yellow, mart, zones, database=database)

