"""Independent SQL statements of the traffic reports, for cross-checking (DuckDB dialect)."""

from ridelake.plans.warehouse_sql import FACT_TRIPS_SQL

FARE_PER_MILE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT pickup_borough, dropoff_borough, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
       count(*) AS trips, median(CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE)) AS median_fare_per_mile
FROM f WHERE trip_distance > 0 AND fare_amount IS NOT NULL
GROUP BY 1, 2, 3
"""

# Every day's highest count is reached when some trip of that day begins or the day itself does.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
t AS (SELECT service_type, pickup_datetime AS a, dropoff_datetime AS b FROM f
      WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR),
d AS (SELECT service_type, CAST(a AS DATE) AS day, a, b FROM t
      UNION ALL
      SELECT service_type, CAST(b AS DATE), CAST(CAST(b AS DATE) AS TIMESTAMP), b FROM t
      WHERE CAST(b AS DATE) > CAST(a AS DATE) AND b > CAST(CAST(b AS DATE) AS TIMESTAMP)),
m AS (SELECT service_type, day, a AS moment FROM d GROUP BY ALL),
c AS (SELECT m.service_type, m.day, m.moment, count(*) AS n
      FROM m JOIN d ON d.service_type = m.service_type AND d.day = m.day AND d.a <= m.moment AND d.b > m.moment
      GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY service_type, day ORDER BY n DESC, moment) AS k FROM c)
SELECT r.service_type, r.day, (SELECT count(*) FROM d WHERE d.service_type = r.service_type AND d.day = r.day) AS trips,
       r.n AS peak_trips, r.moment AS peak_at
FROM r WHERE k = 1
"""

SHAREABLE_TRIPS_DAILY_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
t AS (SELECT pickup_locationid AS p, dropoff_locationid AS d, pickup_datetime AS began,
             row_number() OVER (ORDER BY pickup_datetime) AS id FROM f),
s AS (SELECT DISTINCT a.id FROM t a JOIN t b ON a.p = b.p AND a.d = b.d AND a.id <> b.id
      AND b.began BETWEEN a.began - INTERVAL 300 SECOND AND a.began + INTERVAL 300 SECOND)
SELECT CAST(began AS DATE) AS pickup_date, p AS pickup_locationid, count(*) AS trips, count(s.id) AS shareable_trips,
       count(s.id) / count(*) AS shareable_share
FROM t LEFT JOIN s USING (id) GROUP BY 1, 2
"""
