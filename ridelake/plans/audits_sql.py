"""Independent SQL statements of the raw-data audits and the graded data checks (DuckDB dialect)."""

from ridelake.plans.warehouse_sql import (
    _GREEN_ORDER,
    _YELLOW_ORDER,
    MONTHLY_ZONE_REVENUE_SQL,
    STG_GREEN_TRIPS_SQL,
    STG_YELLOW_TRIPS_SQL,
)
from ridelake.sources.tables import RAW_SCHEMAS

_SERVICES = [("yellow", "yellow_trips", "tpep_pickup_datetime", _YELLOW_ORDER),
             ("green", "green_trips", "lpep_pickup_datetime", _GREEN_ORDER)]
_MONTH = r"regexp_extract(source_file, '(\d{4}-\d{2})', 1)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


STRAY_MONTH_ROWS_SQL = _union([f"""
SELECT '{s}' AS service_type, source_file, count(*) AS file_rows,
       count(*) FILTER (WHERE stray) AS stray_rows,
       min(pu) FILTER (WHERE stray) AS earliest_stray, max(pu) FILTER (WHERE stray) AS latest_stray
FROM (SELECT source_file, {p} AT TIME ZONE 'UTC' AS pu,
             strftime({p} AT TIME ZONE 'UTC', '%Y-%m') <> {_MONTH} AS stray FROM {t}) x
GROUP BY source_file""" for s, t, p, _ in _SERVICES])

DEDUP_LOSS_BY_MONTH_SQL = _union([f"""
SELECT '{s}' AS service_type, r.source_file, r.raw_rows, r.no_vendor_rows,
       coalesce(k.staged_rows, 0) AS staged_rows,
       r.raw_rows - r.no_vendor_rows - coalesce(k.staged_rows, 0) AS duplicate_rows
FROM (SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE VendorID IS NULL) AS no_vendor_rows
      FROM {t} GROUP BY 1) r
LEFT JOIN (
  SELECT source_file, count(*) AS staged_rows FROM (
    SELECT source_file, row_number() OVER (PARTITION BY VendorID, {p} ORDER BY {order}) AS rn
    FROM {t} WHERE VendorID IS NOT NULL) ranked
  WHERE rn = 1 GROUP BY 1) k ON r.source_file = k.source_file""" for s, t, p, order in _SERVICES])

_CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "congestion_surcharge"]


def _charges(service: str) -> str:
    cols = _CHARGES + (["ehail_fee"] if service == "green" else [])
    return " + ".join(f"coalesce(CAST({c} AS DECIMAL(38,9)), 0)" for c in cols)


FARE_CONSISTENCY_AUDIT_SQL = _union([f"""
SELECT '{s}' AS service_type, source_file, count(*) AS rows, count(*) FILTER (WHERE m) AS mismatched_rows,
       coalesce(CAST(sum(diff) FILTER (WHERE m AND diff IS NOT NULL) AS DOUBLE), 0.0) AS net_difference
FROM (SELECT source_file, diff, diff IS NULL OR abs(diff) > 0.005 AS m
      FROM (SELECT source_file, CAST(total_amount AS DECIMAL(38,9)) - ({_charges(s)}) AS diff FROM {t}) a) b
GROUP BY source_file""" for s, t, _, _ in _SERVICES])

TRIPS_MISSING_VENDOR_SQL = _union([f"""
SELECT '{s}' AS service_type, source_file, count(*) AS rows FROM {t}
WHERE VendorID IS NULL GROUP BY source_file""" for s, t, _, _ in _SERVICES])

ORPHAN_ZONE_REFERENCES_SQL = _union([f"""
SELECT '{s}' AS service_type, '{role}' AS role, {col} AS location_id, count(*) AS trips
FROM {t} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY {col}""" for s, t in [("yellow", "yellow_trips"), ("green", "green_trips"), ("fhv", "fhv_trips")]
    for role, col in [("pickup", "PULocationID"), ("dropoff", "DOLocationID")]])

INVALID_PAYMENT_CODES_SQL = _union([f"""
SELECT '{s}' AS service_type, payment_type, count(*) AS trips FROM {t}
WHERE payment_type IS NOT NULL AND payment_type NOT BETWEEN 1 AND 6 GROUP BY payment_type"""
                                    for s, t, _, _ in _SERVICES])

_PROFILED = ["yellow_trips", "green_trips", "fhv_trips", "fhv_csv_lines", "taxi_zones", "ride_messages"]

COLUMN_NULL_PROFILE_SQL = _union([f"""
SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows,
       count(*) - count("{f.name}") AS null_count, (count(*) - count("{f.name}")) / count(*) AS null_share
FROM {t}""" for t in _PROFILED for f in RAW_SCHEMAS[t].fields])


def _checks_for(model: str, alias: str, dropoff_severity: str) -> list[tuple[str, str, str, str, str]]:
    return [
        (model, "tripid", "unique", "warn",
         f"SELECT count(*) FROM (SELECT tripid FROM {alias} WHERE tripid IS NOT NULL "
         "GROUP BY tripid HAVING count(*) > 1) d"),
        (model, "tripid", "not_null", "warn", f"SELECT count(*) FROM {alias} WHERE tripid IS NULL"),
        (model, "pickup_locationid", "relationships", "warn",
         f"SELECT count(*) FROM {alias} WHERE pickup_locationid IS NOT NULL "
         "AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)"),
        (model, "dropoff_locationid", "relationships", dropoff_severity,
         f"SELECT count(*) FROM {alias} WHERE dropoff_locationid IS NOT NULL "
         "AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones)"),
        (model, "payment_type", "accepted_values", "warn",
         f"SELECT count(DISTINCT payment_type) FROM {alias} "
         "WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)"),
    ]


_QUALITY_CHECKS = (_checks_for("stg_green_trips", "g", "error") + _checks_for("stg_yellow_trips", "y", "warn")
                   + [("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error",
                       "SELECT count(*) FROM m WHERE revenue_monthly_total_amount IS NULL")])

STAGING_QUALITY_REPORT_SQL = f"""
WITH g AS ({STG_GREEN_TRIPS_SQL}), y AS ({STG_YELLOW_TRIPS_SQL}), m AS ({MONTHLY_ZONE_REVENUE_SQL}),
c AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS \"check\", '{severity}' AS severity, "
    f"CAST(({query}) AS BIGINT) AS failures"
    for model, column, check, severity, query in _QUALITY_CHECKS) + """)
SELECT model, column_name, "check", severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM c
"""

CSV_SCHEMA_DRIFT_SQL = """
WITH texts AS (
       SELECT source_file, line_number, CASE WHEN right(line, 1) = chr(13) THEN left(line, -1) ELSE line END AS line
       FROM fhv_csv_lines),
     header AS (SELECT 'dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,'
                       || 'Affiliated_base_number' AS line),
     columns AS (SELECT unnest(range(1, 8)) AS position, unnest(string_split(line, ',')) AS column_name FROM header),
     fields AS (SELECT source_file, unnest(range(1, 8)) AS position, trim(unnest(string_split(line, ','))) AS field
                FROM texts
                WHERE line_number > 1 AND line NOT IN (FROM header) AND len(string_split(line, ',')) = 7),
     unquoted AS (SELECT source_file, position,
                         CASE WHEN len(field) > 1 AND field[1] = '"' AND field[-1] = '"' THEN trim(field[2:-2]) ELSE field END AS v
                  FROM fields),
     kinds AS (SELECT source_file, position,
                      CASE WHEN v IN ('', 'NA', 'N/A') THEN 'null'
                           WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 'integer'
                           WHEN regexp_full_match(v, '[+-]?[0-9]+[.][0-9]+') THEN 'decimal'
                           WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'timestamp'
                           ELSE 'text' END AS kind
               FROM unquoted),
     counts AS (SELECT f.source_file, c.position, c.column_name,
                       count_if(kind = 'null') AS n, count_if(kind = 'integer') AS i, count_if(kind = 'decimal') AS d,
                       count_if(kind = 'timestamp') AS t, count_if(kind = 'text') AS s
                FROM (SELECT DISTINCT source_file FROM texts) f CROSS JOIN columns c
                LEFT JOIN kinds k ON k.source_file = f.source_file AND k.position = c.position
                GROUP BY ALL),
     types AS (SELECT *, CASE WHEN i + d + t + s = 0 THEN 'void' WHEN i + d + t + s = i THEN 'bigint'
                              WHEN i + d + t + s = i + d THEN 'double' WHEN i + d + t + s = t THEN 'timestamp'
                              ELSE 'string' END AS inferred_type
               FROM counts)
SELECT source_file, CAST(position AS INTEGER) AS position, column_name, inferred_type, n AS null_values, i AS integer_values,
       d AS decimal_values, t AS timestamp_values, s AS text_values,
       count(DISTINCT nullif(inferred_type, 'void')) OVER (PARTITION BY position) > 1 AS drifts
FROM types
"""
