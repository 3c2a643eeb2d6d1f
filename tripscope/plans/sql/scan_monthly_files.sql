-- Months 2023-07 to 2024-01 in the standard schema: the drifted month is conformed.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM yellow_trips
UNION ALL
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
       timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
       TRY_CAST(passenger_count AS BIGINT) AS passenger_count,
       TRY_CAST(trip_distance AS DOUBLE) AS trip_distance,
       TRY_CAST(RatecodeID AS BIGINT) AS RatecodeID,
       TRY_CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
       TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
       TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
       TRY_CAST(payment_type AS BIGINT) AS payment_type,
       TRY_CAST(fare_amount AS DOUBLE) AS fare_amount,
       TRY_CAST(extra AS DOUBLE) AS extra,
       TRY_CAST(mta_tax AS DOUBLE) AS mta_tax,
       TRY_CAST(tip_amount AS DOUBLE) AS tip_amount,
       TRY_CAST(tolls_amount AS DOUBLE) AS tolls_amount,
       TRY_CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
       TRY_CAST(total_amount AS DOUBLE) AS total_amount,
       TRY_CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       TRY_CAST(airport_fee AS DOUBLE) AS Airport_fee
FROM yellow_trips_drift
