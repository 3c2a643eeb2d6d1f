-- Each raw table's columns against the standard 19-column schema.
WITH standard(pos, column_name, type_name) AS (
  VALUES (0, 'VendorID', 'int'),
         (1, 'tpep_pickup_datetime', 'timestamp_ntz'),
         (2, 'tpep_dropoff_datetime', 'timestamp_ntz'),
         (3, 'passenger_count', 'bigint'),
         (4, 'trip_distance', 'double'),
         (5, 'RatecodeID', 'bigint'),
         (6, 'store_and_fwd_flag', 'string'),
         (7, 'PULocationID', 'int'),
         (8, 'DOLocationID', 'int'),
         (9, 'payment_type', 'bigint'),
         (10, 'fare_amount', 'double'),
         (11, 'extra', 'double'),
         (12, 'mta_tax', 'double'),
         (13, 'tip_amount', 'double'),
         (14, 'tolls_amount', 'double'),
         (15, 'improvement_surcharge', 'double'),
         (16, 'total_amount', 'double'),
         (17, 'congestion_surcharge', 'double'),
         (18, 'Airport_fee', 'double')
), found AS (
  SELECT table_name AS source_table, column_name AS found_name,
         CASE data_type
           WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
           WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
  WHERE table_name IN ('yellow_trips', 'yellow_trips_drift')
), sources(source_table) AS (VALUES ('yellow_trips'), ('yellow_trips_drift'))
SELECT s.source_table, st.column_name, f.found_name, f.found_type,
       coalesce(f.found_name = st.column_name AND f.found_type = st.type_name, false) AS matches
FROM sources s CROSS JOIN standard st
LEFT JOIN found f ON f.source_table = s.source_table AND lower(f.found_name) = lower(st.column_name)
