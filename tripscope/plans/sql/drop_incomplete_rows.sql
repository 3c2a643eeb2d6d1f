-- Raw trips with no null or NaN in any column.
SELECT * FROM yellow_trips
WHERE VendorID IS NOT NULL
    AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL
    AND RatecodeID IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL
    AND PULocationID IS NOT NULL
    AND DOLocationID IS NOT NULL
    AND payment_type IS NOT NULL
    AND fare_amount IS NOT NULL
    AND extra IS NOT NULL
    AND mta_tax IS NOT NULL
    AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL
    AND improvement_surcharge IS NOT NULL
    AND total_amount IS NOT NULL
    AND congestion_surcharge IS NOT NULL
    AND Airport_fee IS NOT NULL
    AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(extra AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(total_amount AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'))
    AND NOT (CAST(Airport_fee AS VARCHAR) IN ('nan', '-nan'))
