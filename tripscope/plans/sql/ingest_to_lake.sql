-- The landed copy equals the raw trips.
SELECT * FROM yellow_trips
