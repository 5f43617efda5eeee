"""Raw tables with declared schemas.

Each raw table is a Parquet file or folder named ``<name>.parquet`` under a
source directory (any Hadoop URI: local, HDFS or an object store).  Reading
casts every column to the declared type, so monthly files whose types drifted
(a long in one month, a double in another) still union by name, and the scan
stays a plain Parquet relation whose filters and projections reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import ensure_utc

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


YELLOW_SCHEMA = _schema(
    ("VendorID", _L), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _D), ("trip_distance", _D), ("RatecodeID", _D),
    ("store_and_fwd_flag", _S), ("PULocationID", _L), ("DOLocationID", _L),
    ("payment_type", _L), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D), ("source_file", _S),
)

GREEN_SCHEMA = _schema(
    ("VendorID", _L), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _D), ("PULocationID", _L),
    ("DOLocationID", _L), ("passenger_count", _D), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _L), ("trip_type", _D),
    ("congestion_surcharge", _D), ("source_file", _S),
)

FHV_SCHEMA = _schema(
    ("hvfhs_license_num", _S), ("dispatching_base_num", _S), ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS), ("PULocationID", _L), ("DOLocationID", _L), ("SR_Flag", _L),
)

FHV_CSV_LINES_SCHEMA = _schema(("source_file", _S), ("line_number", _L), ("line", _S))

ZONES_SCHEMA = _schema(
    ("LocationID", _L), ("Borough", _S), ("Zone", _S), ("service_zone", _S),
)

RIDE_MESSAGES_SCHEMA = _schema(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S),
    ("partition", T.IntegerType()), ("offset", _L), ("timestamp", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "yellow_trips": YELLOW_SCHEMA,
    "green_trips": GREEN_SCHEMA,
    "fhv_trips": FHV_SCHEMA,
    "fhv_csv_lines": FHV_CSV_LINES_SCHEMA,
    "taxi_zones": ZONES_SCHEMA,
    "ride_messages": RIDE_MESSAGES_SCHEMA,
}

# Pickup and dropoff column names of each trip service.
TRIP_TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}

SERVICE_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        current = df.schema[field.name].dataType
        cols.append(col if current == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` and conform it to its declared schema."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(source_dir, name))
    schema = RAW_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_trips(spark: SparkSession, source_dir: str, service: str) -> DataFrame:
    """Raw trips of one service: ``yellow``, ``green`` or ``fhv``."""
    return read_raw(spark, source_dir, SERVICE_TABLES[service])


def read_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup (fixed at a few hundred rows)."""
    return read_raw(spark, source_dir, "taxi_zones")


def file_month(source_file: str = "source_file"):
    """The ``YYYY-MM`` named in a monthly file name such as ``yellow_tripdata_2020-03.parquet``."""
    return F.regexp_extract(F.col(source_file), r"(\d{4}-\d{2})", 1)
