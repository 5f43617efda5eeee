"""Independent SQL statements of the trip reports, for cross-checking.

DuckDB dialect over the raw tables registered as views under their own names.
Times are converted to UTC wall-clock values before dates, hours and months
are taken, matching the jobs' UTC session.
"""

from ridelake.plans.warehouse_sql import FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL


def _utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def _exact_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,9))) AS DOUBLE)"


def _exact_mean(col: str) -> str:
    return f"(CAST(sum(CAST({col} AS DECIMAL(38,9))) AS DOUBLE) / count({col}))"


BOROUGH_FLOW_DAILY_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, pickup_borough,
       dropoff_borough, count(*) AS trips, sum(total_amount) AS revenue
FROM f GROUP BY 1, 2, 3, 4
"""

SERVICE_SHARE_BY_ZONE_MONTH_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
c AS (
  SELECT pickup_locationid, date_trunc('month', pickup_datetime) AS revenue_month,
         max(pickup_zone) AS pickup_zone,
         count(*) FILTER (WHERE service_type = 'Green') AS green_trips,
         count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips
  FROM f GROUP BY 1, 2)
SELECT pickup_locationid, revenue_month, pickup_zone, green_trips, yellow_trips,
       green_trips / (green_trips + yellow_trips) AS green_share
FROM c
"""

TRIP_DURATION_PROFILE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
d AS (SELECT service_type, pickup_borough,
             (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000.0 AS s FROM f)
SELECT service_type, pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE NOT (s > 0 AND s <= 86400)) AS implausible_trips,
       avg(s) FILTER (WHERE s > 0 AND s <= 86400) / 60 AS mean_minutes,
       max(s) FILTER (WHERE s > 0 AND s <= 86400) / 60 AS max_minutes
FROM d GROUP BY 1, 2
"""

PAYMENT_MIX_MONTHLY_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
c AS (SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month,
             payment_type_description, count(*) AS trips, sum(total_amount) AS revenue
      FROM f GROUP BY 1, 2, 3)
SELECT service_type, revenue_month, payment_type_description, trips, revenue,
       trips / sum(trips) OVER (PARTITION BY service_type, revenue_month) AS trip_share
FROM c
"""

ZONE_REVENUE_MOM_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT a.revenue_zone, a.revenue_month, a.service_type,
       a.revenue_monthly_total_amount AS revenue,
       b.revenue_monthly_total_amount AS previous_revenue,
       CAST(a.revenue_monthly_total_amount - b.revenue_monthly_total_amount AS DECIMAL(38,9)) AS change
FROM m a LEFT JOIN m b
  ON a.revenue_zone IS NOT DISTINCT FROM b.revenue_zone AND a.service_type = b.service_type
 AND b.revenue_month = a.revenue_month - INTERVAL 1 MONTH
"""

_CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "total_amount", "congestion_surcharge"]
_NAMES = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
          "total_amount", "congestion_surcharge"]

MONTHLY_LOCATION_REVENUE_SQL = f"""
WITH t AS (
  SELECT PULocationID, lpep_pickup_datetime AS pu, 'green' AS service_type, passenger_count,
         trip_distance, {', '.join(_CHARGES)} FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, 'yellow', passenger_count, trip_distance,
         {', '.join(_CHARGES)} FROM yellow_trips)
SELECT PULocationID AS revenue_zone, date_trunc('month', {_utc('pu')}) AS revenue_month, service_type,
       {', '.join(f'{_exact_sum(c)} AS revenue_monthly_{n}' for c, n in zip(_CHARGES, _NAMES))},
       {_exact_mean('passenger_count')} AS avg_montly_passenger_count,
       {_exact_mean('trip_distance')} AS avg_montly_trip_distance
FROM t GROUP BY 1, 2, 3
"""


def _hourly(table: str, pickup: str, service: str) -> str:
    return f"""
SELECT '{service}' AS service_type, date_trunc('hour', {_utc(pickup)}) AS hour, PULocationID AS zone,
       {_exact_sum('total_amount')} AS amount, count(*) AS number_records
FROM {table} WHERE {pickup} >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2, 3
"""


_GREEN_HOURLY = _hourly("green_trips", "lpep_pickup_datetime", "green")
_YELLOW_HOURLY = _hourly("yellow_trips", "tpep_pickup_datetime", "yellow")

HOURLY_ZONE_REVENUE_SQL = f"{_GREEN_HOURLY} UNION ALL {_YELLOW_HOURLY}"

HOURLY_SERVICE_COMPARISON_SQL = f"""
WITH g AS ({_GREEN_HOURLY}), y AS ({_YELLOW_HOURLY}),
j AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
             g.amount AS green_amount, g.number_records AS green_number_records,
             y.amount AS yellow_amount, y.number_records AS yellow_number_records
      FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, z.LocationID AS locationid, z.Borough AS borough, z.Zone AS zone, z.service_zone,
       green_amount, green_number_records, yellow_amount, yellow_number_records
FROM j JOIN taxi_zones z ON j.zone = z.LocationID
"""

HOURLY_REVENUE_DECLARED_SQL = f"""
SELECT hour, CAST(zone AS INTEGER) AS zone, amount AS revenue, CAST(number_records AS INTEGER) AS count
FROM ({_GREEN_HOURLY}) g
"""

TRIPS_WITH_LOCATIONS_SQL = f"""
SELECT {_utc('y.tpep_pickup_datetime')} AS pickup_datetime, {_utc('y.tpep_dropoff_datetime')} AS dropoff_datetime,
       y.total_amount,
       coalesce(pz.Borough, '') || ' / ' || coalesce(pz.Zone, '') AS pickup_loc,
       coalesce(dz.Borough, '') || ' / ' || coalesce(dz.Zone, '') AS dropoff_loc,
       date_trunc('day', {_utc('y.tpep_dropoff_datetime')}) AS dropoff_day
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = pz.LocationID
JOIN taxi_zones dz ON y.DOLocationID = dz.LocationID
"""

DAILY_DROPOFF_STATS_SQL = f"""
SELECT CAST({_utc('tpep_dropoff_datetime')} AS DATE) AS day, count(*) AS trips,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1 ORDER BY trips DESC, day
"""

DAILY_LOCATION_STATS_SQL = f"""
SELECT CAST({_utc('tpep_dropoff_datetime')} AS DATE) AS day, DOLocationID, count(*) AS trips,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1, 2 ORDER BY trips DESC, day, DOLocationID NULLS LAST
"""

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-15 00:00:00+00'
  AND tpep_pickup_datetime < TIMESTAMPTZ '2020-01-16 00:00:00+00'
"""

LARGEST_TIP_BY_DAY_SQL = f"""
SELECT CAST({_utc('tpep_pickup_datetime')} AS DATE) AS day, max(tip_amount) AS max_tip
FROM yellow_trips GROUP BY 1 ORDER BY max_tip DESC NULLS LAST, day
"""

POPULAR_DESTINATIONS_SQL = f"""
SELECT d.Zone AS dst, count(d.Zone) AS trips
FROM yellow_trips y JOIN taxi_zones d ON y.DOLocationID = d.LocationID
WHERE CAST({_utc('y.tpep_pickup_datetime')} AS DATE) = DATE '2020-01-14'
  AND y.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Brook Yards South')
GROUP BY d.Zone ORDER BY trips DESC, dst NULLS LAST
"""

PRICIEST_ROUTES_SQL = f"""
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, {_exact_mean('y.total_amount')} AS price
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = pz.LocationID
JOIN taxi_zones dz ON y.DOLocationID = dz.LocationID
GROUP BY 1, 2 ORDER BY price DESC NULLS LAST, pickup_zone NULLS LAST, dropoff_zone NULLS LAST
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH t AS (
  SELECT CAST(isodow({_utc('tpep_pickup_datetime')}) AS INTEGER) AS weekday,
         CAST(hour({_utc('tpep_pickup_datetime')}) AS INTEGER) AS hour, total_amount
  FROM yellow_trips
  WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
    AND tpep_pickup_datetime < TIMESTAMPTZ '2021-01-01 00:00:00+00'),
days AS (
  SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS n
  FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) g(d) GROUP BY 1)
SELECT t.weekday, t.hour, count(*) AS trips, {_exact_mean('total_amount')} AS mean_total_amount,
       count(*) / any_value(days.n) AS trips_per_day
FROM t JOIN days ON t.weekday = days.weekday GROUP BY 1, 2
"""

ROLLING_7DAY_ZONE_TRIPS_SQL = f"""
WITH d AS (
  SELECT PULocationID, CAST({_utc('tpep_pickup_datetime')} AS DATE) AS pickup_date, count(*) AS trips
  FROM yellow_trips GROUP BY 1, 2)
SELECT PULocationID, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY PULocationID ORDER BY pickup_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d,
       trips / sum(trips) OVER (PARTITION BY pickup_date) AS share_of_day
FROM d
"""

CROSS_SERVICE_DAILY_VOLUME_SQL = f"""
WITH a AS (
  SELECT CAST({_utc('tpep_pickup_datetime')} AS DATE) AS d, 'yellow' AS s FROM yellow_trips
  UNION ALL SELECT CAST({_utc('lpep_pickup_datetime')} AS DATE), 'green' FROM green_trips
  UNION ALL SELECT CAST({_utc('pickup_datetime')} AS DATE), 'fhv' FROM fhv_trips)
SELECT d AS pickup_date, count(*) FILTER (WHERE s = 'yellow') AS yellow,
       count(*) FILTER (WHERE s = 'green') AS green, count(*) FILTER (WHERE s = 'fhv') AS fhv,
       count(*) AS total
FROM a GROUP BY 1
"""

FHV_BASE_MONTHLY_VOLUME_SQL = f"""
WITH c AS (
  SELECT hvfhs_license_num, dispatching_base_num,
         date_trunc('month', {_utc('pickup_datetime')}) AS pickup_month,
         count(*) AS trips, count(*) FILTER (WHERE SR_Flag = 1) AS shared_requests
  FROM fhv_trips GROUP BY 1, 2, 3)
SELECT hvfhs_license_num, dispatching_base_num, pickup_month, trips, shared_requests,
       trips / sum(trips) OVER (PARTITION BY hvfhs_license_num, pickup_month) AS base_share
FROM c
"""

TIP_RATE_BY_ZONE_SQL = """
SELECT PULocationID, count(*) AS card_trips, avg(tip_amount / fare_amount) AS mean_tip_rate,
       avg(CASE WHEN tip_amount = 0 THEN 1.0 ELSE 0.0 END) AS zero_tip_share
FROM yellow_trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1
"""

FHV_BASE_ID_TAG_SQL = f"""
SELECT CASE WHEN dispatching_base_num IS NOT NULL THEN
         (CASE WHEN CAST(substr(dispatching_base_num, 2) AS BIGINT) % 7 = 0 THEN 's/' ELSE 'e/' END)
         || printf('%03x', CAST(substr(dispatching_base_num, 2) AS BIGINT)) END AS base_id,
       CAST({_utc('pickup_datetime')} AS DATE) AS pickup_date,
       CAST({_utc('dropoff_datetime')} AS DATE) AS dropoff_date, PULocationID, DOLocationID
FROM fhv_trips
"""

BATCH_DURATION_SCORING_SQL = """
SELECT VendorID, lpep_pickup_datetime AT TIME ZONE 'UTC' AS lpep_pickup_datetime, PULocationID,
       DOLocationID, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
"""

SERVICE_TRIP_COUNTS_SQL = """
SELECT 'green' AS service_type, count(*) AS trips FROM green_trips
UNION ALL SELECT 'yellow', count(*) FROM yellow_trips
"""

FHV_TRIP_DURATION_PROFILE_SQL = f"""
WITH d AS (
  SELECT f.hvfhs_license_num, z.Borough AS pickup_borough,
         (epoch_us(f.dropoff_datetime) - epoch_us(f.pickup_datetime)) / 1000000.0 AS s
  FROM fhv_trips f LEFT JOIN taxi_zones z ON f.PULocationID = z.LocationID)
SELECT hvfhs_license_num, pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE NOT (s > 0 AND s <= 86400)) AS implausible_trips,
       avg(s) FILTER (WHERE s > 0 AND s <= 86400) / 60 AS mean_minutes,
       max(s) FILTER (WHERE s > 0 AND s <= 86400) / 60 AS max_minutes
FROM d GROUP BY 1, 2
"""

AIRPORT_TRIP_SHARE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
a AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
c AS (SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, count(*) AS trips,
             count(*) FILTER (WHERE pickup_locationid IN (SELECT LocationID FROM a)
                                 OR dropoff_locationid IN (SELECT LocationID FROM a)) AS airport_trips
      FROM f GROUP BY 1, 2)
SELECT service_type, revenue_month, trips, airport_trips, airport_trips / trips AS airport_share FROM c
"""
