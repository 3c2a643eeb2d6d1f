-- Store-and-forward flag: 1 only for exactly 'Y'.
SELECT store_and_fwd_flag AS raw_flag,
       CAST(CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS BIGINT) AS store_and_fwd_flag
FROM yellow_trips
