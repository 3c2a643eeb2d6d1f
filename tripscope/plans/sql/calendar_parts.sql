-- Month, day of month and hour of the pickup wall-clock time.
SELECT tpep_pickup_datetime,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
       CAST(day(tpep_pickup_datetime) AS BIGINT) AS day,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour
FROM yellow_trips
