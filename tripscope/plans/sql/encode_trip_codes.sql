-- The three raw codes and their 13 fixed 0/1 indicators.
SELECT VendorID, RatecodeID, payment_type,
       CAST(CASE WHEN VendorID = 1 THEN 1 ELSE 0 END AS BIGINT) AS vendor__cmt,
       CAST(CASE WHEN VendorID = 2 THEN 1 ELSE 0 END AS BIGINT) AS vendor__vf,
       CAST(CASE WHEN RatecodeID = 1 THEN 1 ELSE 0 END AS BIGINT) AS rate__standard_rate,
       CAST(CASE WHEN RatecodeID = 2 THEN 1 ELSE 0 END AS BIGINT) AS rate__jfk,
       CAST(CASE WHEN RatecodeID = 3 THEN 1 ELSE 0 END AS BIGINT) AS rate__newark,
       CAST(CASE WHEN RatecodeID = 4 THEN 1 ELSE 0 END AS BIGINT) AS rate__now,
       CAST(CASE WHEN RatecodeID = 5 THEN 1 ELSE 0 END AS BIGINT) AS rate__negotiated,
       CAST(CASE WHEN RatecodeID = 6 THEN 1 ELSE 0 END AS BIGINT) AS rate__group,
       CAST(CASE WHEN payment_type = 1 THEN 1 ELSE 0 END AS BIGINT) AS payment_type__credit_card,
       CAST(CASE WHEN payment_type = 2 THEN 1 ELSE 0 END AS BIGINT) AS payment_type__cash,
       CAST(CASE WHEN payment_type = 3 THEN 1 ELSE 0 END AS BIGINT) AS payment_type__no_charge,
       CAST(CASE WHEN payment_type = 4 THEN 1 ELSE 0 END AS BIGINT) AS payment_type__dispute,
       CAST(CASE WHEN payment_type = 5 THEN 1 ELSE 0 END AS BIGINT) AS payment_type__unknown
FROM yellow_trips
