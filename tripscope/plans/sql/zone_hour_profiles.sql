-- Cleaned trips per pickup zone and hour of day, with mean amount charged and duration.
WITH clean AS (
  SELECT * FROM yellow_trips
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND RatecodeID IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND payment_type IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL
    AND total_amount IS NOT NULL AND congestion_surcharge IS NOT NULL AND Airport_fee IS NOT NULL
    AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(extra AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(mta_tax AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(tip_amount AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(tolls_amount AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(improvement_surcharge AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(congestion_surcharge AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(Airport_fee AS VARCHAR) NOT IN ('nan', '-nan')
    AND trip_distance > 0 AND passenger_count > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT CAST(PULocationID AS BIGINT) AS pu_location,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour,
       CAST(count(*) AS BIGINT) AS trips,
       avg(total_amount) AS mean_total_amount,
       avg(CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 1e6) AS mean_duration
FROM clean
GROUP BY 1, 2
