-- Raw trips with positive distance and passengers and dropoff different from pickup.
SELECT * FROM yellow_trips
WHERE trip_distance > 0 AND passenger_count > 0 AND tpep_dropoff_datetime <> tpep_pickup_datetime
