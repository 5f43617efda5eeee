"""Independent SQL statements of the table-layout jobs' results (DuckDB dialect)."""

_DAY = "CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE)"
_MONTH = r"regexp_extract(source_file, '(\d{4}-\d{2})', 1)"

DAY_PARTITIONED_TRIPS_SQL = f"SELECT {_DAY} AS pickup_date, count(*) AS trips FROM yellow_trips GROUP BY 1"

DAY_CLUSTERED_TRIPS_SQL = (f"SELECT {_DAY} AS pickup_date, VendorID, count(*) AS trips "
                           "FROM yellow_trips GROUP BY 1, 2")

PARTITION_STATS_SQL = f"""
SELECT 'yellow_trips_partitioned' AS table_name, strftime({_DAY}, '%Y%m%d') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC, partition_id
"""

VENDOR_TRIP_COUNT_SQL = f"""
SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 2 AND {_DAY} BETWEEN DATE '2020-06-01' AND DATE '2020-12-31'
"""

DISTINCT_VENDORS_IN_RANGE_SQL = f"""
SELECT DISTINCT VendorID FROM yellow_trips WHERE {_DAY} BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
"""

EXTERNAL_TRIP_TABLE_SQL = "SELECT source_file, count(*) AS trips FROM yellow_trips GROUP BY 1"
