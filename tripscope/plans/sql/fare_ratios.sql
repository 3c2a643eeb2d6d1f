-- Amount charged per passenger, mile and second; 0.0 for a non-positive or NaN divisor.
WITH t AS (
  SELECT total_amount, passenger_count, trip_distance, CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 1e6 AS duration
  FROM yellow_trips
)
SELECT total_amount, passenger_count, trip_distance, duration,
       CASE WHEN total_amount IS NULL OR passenger_count IS NULL THEN NULL WHEN CAST(passenger_count AS DOUBLE) > 0 AND NOT (CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')) THEN total_amount / CAST(passenger_count AS DOUBLE) ELSE 0.0 END AS fare_per_passenger,
       CASE WHEN total_amount IS NULL OR trip_distance IS NULL THEN NULL WHEN CAST(trip_distance AS DOUBLE) > 0 AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) THEN total_amount / CAST(trip_distance AS DOUBLE) ELSE 0.0 END AS fare_per_distance,
       CASE WHEN total_amount IS NULL OR duration IS NULL THEN NULL WHEN CAST(duration AS DOUBLE) > 0 AND NOT (CAST(duration AS VARCHAR) IN ('nan', '-nan')) THEN total_amount / CAST(duration AS DOUBLE) ELSE 0.0 END AS fare_per_duration
FROM t
