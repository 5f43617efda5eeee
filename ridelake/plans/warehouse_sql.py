"""Independent SQL statements of the warehouse models, for cross-checking.

Written in DuckDB's dialect over the raw tables registered as views under
their own names (``yellow_trips``, ``green_trips``, ``taxi_zones``).  Tests run
them with DuckDB and compare the results with the Spark jobs.  Staged times are
UTC wall-clock timestamps, so later steps take dates and months from them
directly, whatever the session's time zone.
"""

_STAGE = """
SELECT
  md5(CAST(CAST(VendorID AS BIGINT) AS VARCHAR) || '-' ||
      strftime({pickup} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(round(RatecodeID) AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  {pickup} AT TIME ZONE 'UTC' AS pickup_datetime,
  {dropoff} AT TIME ZONE 'UTC' AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(round(passenger_count) AS BIGINT) AS passenger_count,
  CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
  {trip_type} AS trip_type,
  CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
  CAST(extra AS DECIMAL(38,9)) AS extra,
  CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
  CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
  {ehail_fee} AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
  CAST(payment_type AS BIGINT) AS payment_type,
  CASE CAST(payment_type AS BIGINT)
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
    AS payment_type_description,
  CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, {pickup}
    ORDER BY {order}) AS rn
  FROM {table} WHERE VendorID IS NOT NULL) ranked
WHERE rn = 1
"""

_GREEN_ORDER = ", ".join(f"{c} NULLS LAST" for c in [
    "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount",
    "store_and_fwd_flag", "RatecodeID", "passenger_count", "trip_distance", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "payment_type", "trip_type", "congestion_surcharge", "source_file"])

_YELLOW_ORDER = ", ".join(f"{c} NULLS LAST" for c in [
    "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "source_file"])

STG_GREEN_TRIPS_SQL = _STAGE.format(
    pickup="lpep_pickup_datetime", dropoff="lpep_dropoff_datetime", table="green_trips",
    trip_type="CAST(round(trip_type) AS BIGINT)", ehail_fee="CAST(ehail_fee AS DECIMAL(38,9))",
    order=_GREEN_ORDER)

STG_YELLOW_TRIPS_SQL = _STAGE.format(
    pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime", table="yellow_trips",
    trip_type="CAST(1 AS BIGINT)", ehail_fee="CAST(0 AS DECIMAL(38,9))",
    order=_YELLOW_ORDER)

FACT_TRIPS_SQL = f"""
WITH g AS ({STG_GREEN_TRIPS_SQL}),
     y AS ({STG_YELLOW_TRIPS_SQL}),
     trips AS (SELECT *, 'Green' AS service_type FROM g
               UNION ALL SELECT *, 'Yellow' AS service_type FROM y),
     z AS (SELECT * FROM taxi_zones WHERE Borough != 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       t.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description, t.congestion_surcharge
FROM trips t
JOIN z pz ON t.pickup_locationid = pz.LocationID
JOIN z dz ON t.dropoff_locationid = dz.LocationID
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone,
       date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       count(*) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_montly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_montly_trip_distance
FROM f
GROUP BY 1, 2, 3
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

DUPLICATE_TRIP_IDS_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT tripid, count(*) AS occurrences FROM f
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1
"""

# The mart as it stands after each file month, which counts all files up to that month.
_TRIPS_UP_TO = """
SELECT m.file_month, '{service}' AS service_type, {pickup} AT TIME ZONE 'UTC' AS pickup_datetime, PULocationID, DOLocationID,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount
FROM {table} t
JOIN file_months m ON regexp_extract(t.source_file, '[0-9]{{4}}-[0-9]{{2}}') <= m.file_month
WHERE VendorID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.file_month, VendorID, {pickup} ORDER BY {order}) = 1
"""

MONTHLY_MART_CHANGES_SQL = f"""
WITH file_months AS (
       SELECT DISTINCT regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}') AS file_month
       FROM (SELECT source_file FROM green_trips UNION ALL SELECT source_file FROM yellow_trips)),
     following AS (SELECT file_month, lead(file_month) OVER (ORDER BY file_month) AS next_month FROM file_months),
     trips AS ({_TRIPS_UP_TO.format(service="Green", table="green_trips", pickup="lpep_pickup_datetime", order=_GREEN_ORDER)}
               UNION ALL
               {_TRIPS_UP_TO.format(service="Yellow", table="yellow_trips", pickup="tpep_pickup_datetime", order=_YELLOW_ORDER)}),
     z AS (SELECT LocationID FROM taxi_zones WHERE Borough != 'Unknown'),
     marts AS (SELECT file_month, service_type, date_trunc('month', pickup_datetime) AS revenue_month,
                      count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue
               FROM trips JOIN z p ON PULocationID = p.LocationID JOIN z d ON DOLocationID = d.LocationID
               GROUP BY ALL),
     earlier AS (SELECT marts.* REPLACE (next_month AS file_month) FROM marts JOIN following USING (file_month)
                 WHERE next_month IS NOT NULL)
SELECT file_month, service_type, revenue_month,
       coalesce(e.trips, 0) AS trips_before, coalesce(m.trips, 0) AS trips_after,
       coalesce(e.revenue, 0) AS revenue_before, coalesce(m.revenue, 0) AS revenue_after
FROM marts m FULL JOIN earlier e USING (file_month, service_type, revenue_month)
WHERE m.trips IS DISTINCT FROM e.trips OR m.revenue IS DISTINCT FROM e.revenue
"""
