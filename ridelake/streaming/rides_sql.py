"""Independent SQL statements of the ride-stream jobs' final results (DuckDB dialect).

A streaming job drained to the end must equal a batch computation over the
whole message log; these statements state that batch result.
"""

_JSON = """
WITH j AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts, "key", "value",
         CASE WHEN "value" IS NOT NULL THEN try(decode("value")) END AS v
  FROM ride_messages WHERE topic = 'taxi_rides.json'),
t AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN 1 END AS obj FROM j),
r AS (
  SELECT *,
    CASE WHEN obj = 1 AND json_type(v, '$.vendorId') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(v, '$.vendorId') AS INTEGER)
         WHEN obj = 1 AND json_type(v, '$.vendorId') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(v, '$.vendorId'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.vendorId') AS INTEGER) END AS vendorId,
    CASE WHEN obj = 1 AND json_type(v, '$.passenger_count') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(v, '$.passenger_count') AS INTEGER) END AS passenger_count,
    CASE WHEN obj = 1 AND json_type(v, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract_string(v, '$.trip_distance') AS DOUBLE) END AS trip_distance,
    CASE WHEN obj = 1 AND json_type(v, '$.payment_type') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(v, '$.payment_type') AS INTEGER) END AS payment_type,
    CASE WHEN obj = 1 AND json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) END AS total_amount
  FROM t),
rides AS (
  SELECT * FROM r WHERE vendorId IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
                   AND payment_type IS NOT NULL AND total_amount IS NOT NULL)
"""

RIDE_STREAM_VALIDATE_SQL = _JSON + """
SELECT "partition", "offset", ts AS "timestamp", vendorId, passenger_count, trip_distance, payment_type,
       total_amount
FROM rides
"""

VENDOR_RIDE_COUNTS_SQL = _JSON + "SELECT vendorId, count(*) AS rides FROM rides GROUP BY 1"

RIDE_PRICE_BRANCH_SQL = _JSON + """
SELECT "partition" AS source_partition, "offset" AS source_offset,
       CASE WHEN total_amount >= 40.0 THEN 'taxi_rides.high_amount' ELSE 'taxi_rides.low_amount' END
         AS destination, "key", "value"
FROM rides
"""

MINUTE_REVENUE_STREAM_SQL = _JSON + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS rides,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE total_amount >= 40.0) AS high_amount_rides
FROM rides GROUP BY 1
"""

VENDOR_MINUTE_COUNTS_SQL = _JSON + """,
ranked AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM rides)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, vendorId, count(*) AS rides
FROM ranked WHERE before IS NULL OR ts >= before - INTERVAL 1 HOUR
GROUP BY 1, 2, 3
"""

RIDE_STREAM_ARCHIVE_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM ride_messages
"""

RIDE_STREAM_DEDUP_SQL = """
SELECT topic, "partition", min("offset") AS "offset", "key", "value", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM ride_messages GROUP BY topic, "partition", "key", "value", "timestamp"
"""

LATE_MESSAGE_AUDIT_SQL = """
WITH m AS (
  SELECT topic, "partition", "timestamp" AS ts,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ride_messages),
l AS (
  SELECT topic, "partition",
         CASE WHEN before > ts THEN (epoch_us(before) - epoch_us(ts)) / 1000000.0 END AS late FROM m)
SELECT topic, "partition", count(*) AS messages, count(late) AS late_messages,
       count(*) FILTER (WHERE late > 3600) AS over_one_hour, coalesce(max(late), 0.0) AS max_lateness_seconds
FROM l GROUP BY 1, 2
"""

RIDE_JSON_PUBLISH_SQL = """
SELECT CAST(VendorID AS INTEGER) AS key_vendor_id, CAST(VendorID AS INTEGER) AS vendorId,
       CAST(round(passenger_count) AS INTEGER) AS passenger_count, trip_distance,
       CAST(payment_type AS INTEGER) AS payment_type, total_amount
FROM yellow_trips
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
  AND payment_type IS NOT NULL AND total_amount IS NOT NULL
"""

RIDE_ARCHIVE_FIGURES_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AT TIME ZONE 'UTC' AS first_timestamp, max("timestamp") AT TIME ZONE 'UTC' AS last_timestamp,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes
FROM ride_messages GROUP BY topic, "partition"
"""
