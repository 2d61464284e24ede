"""Reference SQL (DuckDB dialect) stating what each trip report returns.

Each statement reads the table ``trips`` and is used by the tests to check the
Spark operators. DuckDB numbers Sunday 0 in ``dayofweek``, hence the + 1.
"""

CLEANED_TRIPS = """
cleaned AS (
  SELECT *, fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount
            + total_amount AS Revenue
  FROM trips
  WHERE fare_amount >= 0 AND passenger_count > 0 AND trip_distance > 0
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)
"""

PUBLISHED_TRIPS = """
published AS (
  SELECT *, fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount
            + total_amount AS Revenue
  FROM trips
  WHERE fare_amount >= 0 AND passenger_count > 0 AND trip_distance > 0)
"""

CLEAN_TRIPS_SQL = f"WITH {CLEANED_TRIPS} SELECT * EXCLUDE (Revenue) FROM cleaned"

TRIP_REVENUE_SQL = """
SELECT *, fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount
          + total_amount AS Revenue
FROM trips
"""

PASSENGERS_BY_AREA_SQL = f"""WITH {CLEANED_TRIPS}
SELECT PULocationID, CAST(sum(passenger_count) AS BIGINT) AS total_passengers
FROM cleaned GROUP BY PULocationID ORDER BY total_passengers DESC, PULocationID NULLS LAST
"""

FARE_BY_VENDOR_SQL = f"""WITH {CLEANED_TRIPS}
SELECT VendorID, avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total_earning,
       count(*) AS trip_count
FROM cleaned GROUP BY VendorID ORDER BY VendorID NULLS FIRST
"""

RUNNING_PAYMENT_COUNT_SQL = f"""WITH {CLEANED_TRIPS}
SELECT trip_id, payment_type, tpep_pickup_datetime,
       CAST(row_number() OVER (PARTITION BY payment_type
                               ORDER BY tpep_pickup_datetime, trip_id) AS INTEGER) AS moving_payment_count
FROM cleaned
"""

PAYMENT_MODE_SUMMARY_SQL = f"""WITH {CLEANED_TRIPS}
SELECT payment_type, count(*) AS total_payments, CAST(count(*) AS INTEGER) AS max_moving_count
FROM cleaned GROUP BY payment_type ORDER BY total_payments DESC, payment_type NULLS LAST
"""

TOP_VENDORS_ON_DATE_SQL = f"""WITH {CLEANED_TRIPS}
SELECT VendorID, '2020-01-15' AS date, sum(total_amount) AS total_revenue,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       sum(trip_distance) AS total_distance, count(*) AS trip_count
FROM cleaned
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2020-01-15'
GROUP BY VendorID ORDER BY total_revenue DESC, VendorID NULLS LAST LIMIT 2
"""

TOP_ROUTES_SQL = f"""WITH {CLEANED_TRIPS}
SELECT PULocationID, DOLocationID, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance
FROM cleaned GROUP BY PULocationID, DOLocationID
ORDER BY total_passengers DESC, PULocationID NULLS LAST, DOLocationID NULLS LAST LIMIT 10
"""

RECENT_PICKUPS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT PULocationID, CAST(sum(passenger_count) AS BIGINT) AS recent_passengers,
       count(*) AS recent_trips
FROM cleaned
WHERE tpep_pickup_datetime >= (SELECT max(tpep_pickup_datetime) FROM cleaned) - INTERVAL 10 SECOND
GROUP BY PULocationID ORDER BY recent_passengers DESC, PULocationID NULLS LAST LIMIT 10
"""

REVENUE_TREND_SQL = f"""WITH {CLEANED_TRIPS}
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       sum(Revenue) AS hourly_revenue, count(*) AS trip_count, avg(Revenue) AS avg_revenue_per_trip
FROM cleaned GROUP BY 1, 2 ORDER BY 1, 2
"""

VENDOR_MARKET_SHARE_SQL = f"""WITH {CLEANED_TRIPS},
per_vendor AS (
  SELECT VendorID, count(*) AS total_trips, sum(Revenue) AS total_revenue, avg(Revenue) AS avg_revenue,
         avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers,
         stddev_samp(Revenue) AS revenue_stddev
  FROM cleaned GROUP BY VendorID)
SELECT *, round(100.0 * total_trips / sum(total_trips) OVER (), 2) AS market_share_trips,
       round(100.0 * total_revenue / nullif(sum(total_revenue) OVER (), 0), 2) AS market_share_revenue
FROM per_vendor
"""

PEAK_HOURS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers, avg(Revenue) AS avg_revenue,
       avg(trip_distance) AS avg_distance
FROM cleaned GROUP BY 1 ORDER BY 1
"""

PICKUP_HOTSPOTS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT PULocationID, count(*) AS pickup_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers_pickup,
       avg(Revenue) AS avg_revenue_from_location
FROM cleaned GROUP BY PULocationID ORDER BY pickup_count DESC, PULocationID NULLS LAST LIMIT 20
"""

DROPOFF_HOTSPOTS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT DOLocationID, count(*) AS dropoff_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers_dropoff,
       avg(Revenue) AS avg_revenue_to_location
FROM cleaned GROUP BY DOLocationID ORDER BY dropoff_count DESC, DOLocationID NULLS LAST LIMIT 20
"""

PAYMENT_LABEL_CASE = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
  WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' ELSE 'Other' END"""

PAYMENT_TYPE_STATS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT payment_type, {PAYMENT_LABEL_CASE} AS payment_description, count(*) AS transaction_count,
       sum(Revenue) AS total_revenue, avg(Revenue) AS avg_revenue, avg(tip_amount) AS avg_tip,
       avg(tip_amount) / nullif(avg(fare_amount), 0) * 100 AS avg_tip_percentage
FROM cleaned GROUP BY 1, 2 ORDER BY transaction_count DESC, payment_type NULLS LAST
"""

PAYMENT_LABELS_SQL = f"SELECT trip_id, payment_type, {PAYMENT_LABEL_CASE} AS payment_description FROM trips"

DISTANCE_BUCKET_CASE = """CASE WHEN trip_distance <= 1 THEN '0-1 miles' WHEN trip_distance <= 3 THEN '1-3 miles'
  WHEN trip_distance <= 5 THEN '3-5 miles' WHEN trip_distance <= 10 THEN '5-10 miles' ELSE '10+ miles' END"""

DISTANCE_BUCKETS_SQL = f"SELECT trip_id, trip_distance, {DISTANCE_BUCKET_CASE} AS distance_bucket FROM trips"

DISTANCE_BUCKET_STATS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT {DISTANCE_BUCKET_CASE} AS distance_bucket, count(*) AS trip_count, avg(Revenue) AS avg_revenue,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip, min(trip_distance) AS min_distance,
       max(trip_distance) AS max_distance
FROM cleaned GROUP BY 1 ORDER BY avg_revenue NULLS FIRST, distance_bucket
"""

SURGE_BY_TIME_SQL = f"""WITH {CLEANED_TRIPS},
rated AS (
  SELECT *, CASE WHEN Revenue IS NULL THEN NULL WHEN trip_distance > 0 THEN Revenue / trip_distance
                 ELSE 0 END AS rpm
  FROM cleaned)
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       avg(rpm) AS avg_revenue_per_mile, count(*) AS trip_count, stddev_samp(rpm) AS revenue_per_mile_stddev
FROM rated GROUP BY 1, 2 ORDER BY 1, 2
"""

PASSENGER_GROUP_STATS_SQL = f"""WITH {CLEANED_TRIPS}
SELECT passenger_count, count(*) AS trip_count, sum(Revenue) AS total_revenue, avg(Revenue) AS avg_revenue,
       avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip,
       avg(Revenue) / nullif(passenger_count, 0) AS revenue_per_passenger
FROM cleaned GROUP BY passenger_count ORDER BY passenger_count
"""

TRIP_SUMMARY_SQL = f"""WITH {CLEANED_TRIPS}
SELECT count(*) AS total_records, count(DISTINCT VendorID) AS unique_vendors,
       count(DISTINCT PULocationID) AS unique_pickup_locations,
       count(DISTINCT DOLocationID) AS unique_dropoff_locations,
       min(tpep_pickup_datetime) AS earliest_trip, max(tpep_pickup_datetime) AS latest_trip,
       sum(Revenue) AS total_revenue, avg(Revenue) AS avg_revenue,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers, avg(passenger_count) AS avg_passengers,
       sum(trip_distance) AS total_distance, avg(trip_distance) AS avg_distance
FROM cleaned
"""

PUBLISHED_TRIPS_SQL = f"WITH {PUBLISHED_TRIPS} SELECT * FROM published"

CALENDAR_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trips
           WHERE tpep_pickup_datetime IS NOT NULL),
f AS (SELECT pickup_date,
             (year(pickup_date) % 4 = 0 AND year(pickup_date) % 100 <> 0) OR year(pickup_date) % 400 = 0
               AS is_leap_year,
             CAST(last_day(pickup_date) - CAST((dayofweek(last_day(pickup_date)) + 1) % 7 AS INTEGER)
                  AS DATE) AS last_saturday
      FROM d)
SELECT *, pickup_date = last_saturday AS is_last_saturday FROM f
"""

SAMPLE_HIT_PROBABILITY_SQL = """
WITH g AS (SELECT PULocationID, count(*) AS n, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS m
           FROM trips GROUP BY PULocationID)
SELECT PULocationID, n, m,
       CASE WHEN n < 2 THEN NULL
            ELSE round(1 - (CAST(n - m AS DOUBLE) / n) * (CAST(n - m - 1 AS DOUBLE) / (n - 1)), 4) END
         AS probability
FROM g
"""

TRIP_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS records,
         count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)) AS negative_or_missing_fare,
         count(*) FILTER (WHERE NOT coalesce(passenger_count > 0, false)) AS no_passengers,
         count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS no_distance,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS missing_time,
         count(*) FILTER (WHERE coalesce(tpep_dropoff_datetime <= tpep_pickup_datetime, false))
           AS dropoff_not_after_pickup,
         count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2020-01-01'
                                             AND tpep_pickup_datetime < TIMESTAMP '2020-02-01', false))
           AS pickup_outside_month,
         count(*) - count(DISTINCT trip_id) AS repeated_copies,
         count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0 AND passenger_count > 0 AND trip_distance > 0
                                             AND tpep_pickup_datetime IS NOT NULL
                                             AND tpep_dropoff_datetime IS NOT NULL, false)) AS fails_cleaning
  FROM trips)
SELECT 'negative_or_missing_fare' AS problem, negative_or_missing_fare AS affected, records FROM c
UNION ALL SELECT 'no_passengers', no_passengers, records FROM c
UNION ALL SELECT 'no_distance', no_distance, records FROM c
UNION ALL SELECT 'missing_time', missing_time, records FROM c
UNION ALL SELECT 'dropoff_not_after_pickup', dropoff_not_after_pickup, records FROM c
UNION ALL SELECT 'pickup_outside_month', pickup_outside_month, records FROM c
UNION ALL SELECT 'repeated_copies', repeated_copies, records FROM c
UNION ALL SELECT 'fails_cleaning', fails_cleaning, records FROM c
"""

DEDUPE_TRIP_RECORDS_SQL = """
SELECT DISTINCT ON (trip_id) * FROM trips
ORDER BY trip_id, VendorID DESC NULLS LAST, tpep_pickup_datetime DESC NULLS LAST,
         tpep_dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
         RatecodeID DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, PULocationID DESC NULLS LAST,
         DOLocationID DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST,
         extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
         improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST
"""

RATE_REVENUE_SQL = f"""WITH {CLEANED_TRIPS}
SELECT RatecodeID, count(*) AS trips, round(sum(Revenue) / sum(trip_distance), 2) AS revenue_per_mile
FROM cleaned GROUP BY RatecodeID
"""

RECONCILE_TRIP_CHARGES_SQL = """
WITH summed AS (
  SELECT t.trip_id, total_amount, fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount
         + congestion_surcharge AS charges
  FROM trips t LEFT JOIN trip_surcharges s ON s.trip_id = t.trip_id)
SELECT trip_id, total_amount, round(charges, 2) AS charges, round(total_amount - charges, 2) AS difference,
       CASE WHEN total_amount - charges IS NULL THEN 'incomplete' ELSE 'mismatch' END AS problem
FROM summed WHERE total_amount - charges IS NULL OR abs(total_amount - charges) > 0.005
"""
