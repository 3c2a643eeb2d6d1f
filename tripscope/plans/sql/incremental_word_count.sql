-- Partial counts plus the word counts of the book lines, totals of 2 or more.
WITH t AS (
  SELECT shard, value, regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM partial_counts
), p AS (
  SELECT shard, value, trimmed, strpos(trimmed, chr(9)) AS tab,
         regexp_replace(substr(trimmed, strpos(trimmed, chr(9)) + 1), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS rest
  FROM t
), q AS (
  SELECT shard, value, tab,
         CASE WHEN tab > 0 THEN substr(trimmed, 1, tab - 1) END AS word,
         CASE WHEN tab > 0 AND regexp_full_match(rest, '[+-]?[0-9]+(_[0-9]+)*')
              THEN TRY_CAST(replace(rest, '_', '') AS BIGINT) END AS count
  FROM p
), w AS (
  SELECT unnest(regexp_split_to_array(
           lower(regexp_replace(value, '[^0-9A-Za-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')), '[^0-9a-z]+')) AS word
  FROM book_lines
), both_sources AS (
  SELECT word, CAST(1 AS BIGINT) AS count FROM w WHERE word <> ''
  UNION ALL
  SELECT word, count FROM q WHERE tab > 0 AND count IS NOT NULL
)
SELECT word, CAST(sum(count) AS BIGINT) AS count
FROM both_sources GROUP BY word HAVING sum(count) >= 2 ORDER BY word
