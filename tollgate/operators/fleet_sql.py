"""Reference SQL for the fleet reports, straight from their definitions."""

DRIVEN_TRIPS = """driven AS (
  SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID AS origin, DOLocationID AS goal
  FROM trips
  WHERE fare_amount >= 0 AND passenger_count > 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime)"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {DRIVEN_TRIPS},
counted AS (
  SELECT p.pickup, count(*) AS trips
  FROM (SELECT DISTINCT pickup FROM driven) p JOIN driven d ON d.pickup <= p.pickup AND d.dropoff > p.pickup
  GROUP BY p.pickup)
SELECT strftime(pickup, '%Y-%m-%d') AS pickup_date, max(trips) AS peak_trips, arg_min(pickup, (-trips, pickup)) AS peak_time
FROM counted GROUP BY 1
"""

TAXIS_NEEDED_BY_ZONE_SQL = f"""WITH {DRIVEN_TRIPS},
known AS (SELECT * FROM driven WHERE origin IS NOT NULL AND goal IS NOT NULL),
moments AS (
  SELECT zone, moment, sum(away) AS away, sum(back) AS back
  FROM (SELECT origin AS zone, pickup AS moment, 1 AS away, 0 AS back FROM known
        UNION ALL SELECT goal, dropoff, 0, 1 FROM known)
  GROUP BY zone, moment),
standing AS (SELECT *, sum(back - away) OVER (PARTITION BY zone ORDER BY moment) AS taxis FROM moments),
zones AS (
  SELECT zone, sum(away) AS pickups, sum(back) AS dropoffs, greatest(-min(taxis), 0) AS needed, arg_min(moment, (taxis, moment)) AS needed_at
  FROM standing GROUP BY zone)
SELECT zone, pickups::BIGINT, dropoffs::BIGINT, needed::BIGINT, CASE WHEN needed > 0 THEN needed_at END, (needed + dropoffs - pickups)::BIGINT
FROM zones
"""
