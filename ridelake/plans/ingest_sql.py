"""Independent SQL statements of the ingestion and publishing jobs' results (DuckDB dialect)."""

from ridelake.sources.tables import RAW_SCHEMAS


def _utc_columns(table: str) -> str:
    """Every column of a raw table, with times as UTC wall-clock timestamps."""
    return ", ".join(f"{f.name} AT TIME ZONE 'UTC' AS {f.name}" if f.dataType.simpleString() == "timestamp"
                     else f.name for f in RAW_SCHEMAS[table].fields)


_MONTH = r"regexp_extract(source_file, '(\d{4}-\d{2})', 1)"

MONTHLY_TRIP_BACKFILL_SQL = "\nUNION ALL\n".join(f"""
SELECT '{s}' AS service_type, {_MONTH} AS file_month, count(*) AS rows_landed,
       min({p}) AT TIME ZONE 'UTC' AS min_pickup, max({p}) AT TIME ZONE 'UTC' AS max_pickup
FROM {t} WHERE {_MONTH} BETWEEN '2020-01' AND '2020-12' GROUP BY 2"""
    for s, t, p in [("yellow", "yellow_trips", "tpep_pickup_datetime"),
                    ("green", "green_trips", "lpep_pickup_datetime")])

ZONE_LOOKUP_LOAD_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

MONTHLY_TABLE_LOAD_SQL = f"""
SELECT 'yellow_taxi_' || replace({_MONTH}, '-', '_') AS table_name, count(*) AS rows_loaded,
       sum(total_amount) AS total_amount_sum
FROM yellow_trips GROUP BY 1
"""

TRIP_CSV_EXPORT_SQL = f"SELECT {_utc_columns('green_trips')} FROM green_trips"

DATASET_PUBLISH_SQL = f"SELECT {_utc_columns('fhv_trips')} FROM fhv_trips"

FHV_REPARTITIONED_COPY_SQL = f"SELECT {_utc_columns('fhv_trips')} FROM fhv_trips"

DATASET_RELOCATE_SQL = f"""
SELECT source_file, count(*) AS source_rows, count(*) AS destination_rows
FROM yellow_trips WHERE {_MONTH} LIKE '2020-0%' GROUP BY 1
"""
