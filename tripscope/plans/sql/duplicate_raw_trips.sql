-- Raw records occurring more than once, with the number of copies.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, CAST(count(*) AS BIGINT) AS copies
FROM yellow_trips
GROUP BY ALL
HAVING count(*) >= 2
