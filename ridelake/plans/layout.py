"""Table layouts for selective reads: day partitions, vendor clustering, external tables.

A day-partitioned copy of the yellow trips lets date-range queries read only
the folders of the selected days (partition pruning); sorting each day's files
by vendor narrows every file's min/max vendor statistics so vendor filters skip
row groups inside a day.  Writes use a ``rebalance`` hint on the partition
column: rows of one day meet in few tasks (few files per folder) while adaptive
execution splits an oversized day into several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.sinks import publish_table, register_table, table_location, write_parquet
from ridelake.operators.versions import remember, remembered, source_state
from ridelake.session import ensure_utc
from ridelake.sources.tables import YELLOW_SCHEMA, read_trips, table_path

PARTITIONED_TABLE = "yellow_trips_partitioned"
CLUSTERED_TABLE = "yellow_trips_clustered"
EXTERNAL_TABLE = "yellow_trips_external"


def with_pickup_date(yellow: DataFrame) -> DataFrame:
    """Yellow trips plus ``pickup_date``, the UTC date of pickup."""
    return yellow.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


def day_partitioned(yellow: DataFrame) -> DataFrame:
    """Rows arranged for a write partitioned by pickup date."""
    return with_pickup_date(yellow).hint("rebalance", "pickup_date")


def day_clustered(yellow: DataFrame) -> DataFrame:
    """Rows arranged for a day-partitioned write whose files each hold one vendor or few.

    Tasks take ranges of vendor, date and pickup time.  Their number is fixed, since merged small ranges would bring
    a day's vendors into one file again.
    """
    tasks = int(yellow.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (with_pickup_date(yellow).repartitionByRange(tasks, "VendorID", "pickup_date", "tpep_pickup_datetime")
            .sortWithinPartitions("pickup_date", "VendorID", "tpep_pickup_datetime"))


def build_day_partitioned(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the day-partitioned copy of the yellow trips and return the table."""
    source = table_path(source_dir, "yellow_trips")
    state, path = source_state(spark, source), table_location(spark, PARTITIONED_TABLE)
    table = publish_table(spark, day_partitioned(read_trips(spark, source_dir, "yellow")), PARTITIONED_TABLE, path=path,
                          database=database, partition_by=["pickup_date"])
    remember(spark, PARTITIONED_TABLE, source, state, path=path)
    return table


def current_day_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day-partitioned copy that was made from the present yellow files.

    Where there is none, or files were added or changed since, a new copy is
    written first; its table name is left to :func:`build_day_partitioned`.
    """
    source = table_path(source_dir, "yellow_trips")
    known = remembered(spark, PARTITIONED_TABLE, source)
    if known is None:
        state, path = source_state(spark, source), table_location(spark, PARTITIONED_TABLE)
        write_parquet(day_partitioned(read_trips(spark, source_dir, "yellow")), path, partition_by=["pickup_date"])
        remember(spark, PARTITIONED_TABLE, source, state, path=path)
        known = {"path": path}
    ensure_utc(spark)
    schema = with_pickup_date(spark.createDataFrame([], YELLOW_SCHEMA)).schema
    return spark.read.schema(schema).parquet(known["path"])


def build_day_clustered(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the day-partitioned, vendor-clustered copy of the yellow trips and return the table."""
    return publish_table(spark, day_clustered(read_trips(spark, source_dir, "yellow")), CLUSTERED_TABLE,
                         database=database, partition_by=["pickup_date"])


def dated_trips(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Yellow trips in folders by pickup date: ``table`` when named, else the current copy of the yellow files."""
    return spark.table(table) if table else current_day_partitioned(spark, source_dir)


def date_between(first: str, last: str) -> F.Column:
    """Inclusive range on the stored partition column (prunes folders)."""
    return F.col("pickup_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))


def vendor_trip_count(table: DataFrame, vendor: int = 2, first: str = "2020-06-01",
                      last: str = "2020-12-31") -> DataFrame:
    """Trips of one vendor with pickup dates in ``first`` to ``last`` (one row)."""
    return (table.filter(date_between(first, last) & (F.col("VendorID") == vendor))
            .agg(F.count(F.lit(1)).alias("trips")))


def distinct_vendors_in_range(table: DataFrame, first: str = "2020-06-01",
                              last: str = "2020-06-30") -> DataFrame:
    """Distinct vendors with pickups in the date range."""
    return table.filter(date_between(first, last)).select("VendorID").distinct()


def partition_stats(table: DataFrame, table_name: str = PARTITIONED_TABLE) -> DataFrame:
    """Rows per date partition, largest first."""
    return (table.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.date_format("pickup_date", "yyyyMMdd").alias("partition_id"), "total_rows")
            .orderBy(F.desc("total_rows"), F.asc("partition_id")))


def register_external(spark: SparkSession, location: str, name: str = EXTERNAL_TABLE,
                      database: str | None = None) -> DataFrame:
    """Name existing Parquet files as a catalog table without copying them."""
    return register_table(spark, name, location, database)


def trips_per_file(table: DataFrame) -> DataFrame:
    return table.groupBy("source_file").agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------------------
# Jobs over a source directory.


def run_day_partitioned_trips(spark, source_dir, database: str | None = None):
    """Write the day-partitioned yellow copy and count its rows per date."""
    table = build_day_partitioned(spark, source_dir, database)
    return table.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def run_day_clustered_trips(spark, source_dir, database: str | None = None):
    """Write the day-partitioned, vendor-sorted yellow copy and count rows per date and vendor."""
    table = build_day_clustered(spark, source_dir, database)
    return table.groupBy("pickup_date", "VendorID").agg(F.count(F.lit(1)).alias("trips"))


def run_vendor_trip_count(spark, source_dir, vendor: int = 2, first: str = "2020-06-01",
                          last: str = "2020-12-31", table: str | None = None):
    """One vendor's yellow trips in a date range, from the folders of those days only."""
    return vendor_trip_count(dated_trips(spark, source_dir, table), vendor, first, last)


def run_distinct_vendors_in_range(spark, source_dir, first: str = "2020-06-01", last: str = "2020-06-30",
                                  table: str | None = None):
    """Distinct vendors with pickups in a date range, from the folders of those days only."""
    return distinct_vendors_in_range(dated_trips(spark, source_dir, table), first, last)


def run_partition_stats(spark, source_dir, table: str | None = None):
    """Rows per date partition of the day-partitioned copy, largest first."""
    return partition_stats(dated_trips(spark, source_dir, table))


def run_external_trip_table(spark, source_dir, database: str | None = None):
    """Register the yellow files as an external table and count trips per file through it."""
    table = register_external(spark, table_path(source_dir, "yellow_trips"), database=database)
    return trips_per_file(table)
