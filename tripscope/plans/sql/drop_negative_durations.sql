-- Raw trips whose dropoff is strictly after pickup.
SELECT * FROM yellow_trips
WHERE tpep_dropoff_datetime > tpep_pickup_datetime
