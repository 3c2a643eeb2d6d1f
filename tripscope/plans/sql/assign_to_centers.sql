-- Nearest of the five given centers, ties to the lower index.
WITH d AS (
  SELECT id, features,
         (features[1] - 0.0) * (features[1] - 0.0) + (features[2] - 0.0) * (features[2] - 0.0) + (features[3] - 0.0) * (features[3] - 0.0) + (features[4] - 0.0) * (features[4] - 0.0) + (features[5] - 0.0) * (features[5] - 0.0) AS d0,
         (features[1] - 5.0) * (features[1] - 5.0) + (features[2] - 0.0) * (features[2] - 0.0) + (features[3] - 0.0) * (features[3] - 0.0) + (features[4] - 0.0) * (features[4] - 0.0) + (features[5] - 0.0) * (features[5] - 0.0) AS d1,
         (features[1] - -5.0) * (features[1] - -5.0) + (features[2] - 0.0) * (features[2] - 0.0) + (features[3] - 0.0) * (features[3] - 0.0) + (features[4] - 0.0) * (features[4] - 0.0) + (features[5] - 0.0) * (features[5] - 0.0) AS d2,
         (features[1] - 0.0) * (features[1] - 0.0) + (features[2] - 5.0) * (features[2] - 5.0) + (features[3] - 0.0) * (features[3] - 0.0) + (features[4] - 0.0) * (features[4] - 0.0) + (features[5] - 0.0) * (features[5] - 0.0) AS d3,
         (features[1] - 0.0) * (features[1] - 0.0) + (features[2] - -5.0) * (features[2] - -5.0) + (features[3] - 0.0) * (features[3] - 0.0) + (features[4] - 0.0) * (features[4] - 0.0) + (features[5] - 0.0) * (features[5] - 0.0) AS d4
  FROM trip_vectors
), m AS (
  SELECT *, least(d0, d1, d2, d3, d4) AS best FROM d
), labelled AS (
  SELECT id, features,
         CAST(CASE WHEN d0 = best THEN 0 WHEN d1 = best THEN 1 WHEN d2 = best THEN 2
                   WHEN d3 = best THEN 3 ELSE 4 END AS INTEGER) AS cluster,
         best AS sq_distance
  FROM m
)
SELECT id, cluster, sq_distance FROM labelled
