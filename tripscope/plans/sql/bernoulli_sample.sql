-- Rows whose md5-derived 52-bit draw falls below 0.001 of its range (seed 42).
SELECT id, features FROM trip_vectors
WHERE ('0x' || substr(md5('42:' || id), 1, 13))::BIGINT < 4503599627370
