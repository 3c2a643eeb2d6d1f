-- Signed trip duration in seconds, microseconds kept.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 1e6 AS duration
FROM yellow_trips
