-- Normalized non-empty words with the position of their raw token.
WITH t AS (
  SELECT book, line_no,
         regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM book_lines
), tok AS (
  SELECT book, line_no,
         unnest(regexp_split_to_array(trimmed, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS token,
         unnest(range(1, len(regexp_split_to_array(trimmed, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) + 1)) AS position
  FROM t WHERE trimmed <> ''
)
SELECT book, line_no, CAST(position AS BIGINT) AS position, word
FROM (SELECT book, line_no, position, lower(regexp_replace(token, '[^0-9A-Za-z]', '', 'g')) AS word FROM tok)
WHERE word <> ''
