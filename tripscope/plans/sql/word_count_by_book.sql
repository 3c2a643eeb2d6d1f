-- Per-volume counts of words seen at least twice in that volume.
WITH w AS (
  SELECT book, unnest(regexp_split_to_array(
           lower(regexp_replace(value, '[^0-9A-Za-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')), '[^0-9a-z]+')) AS word
  FROM book_lines
)
SELECT book, word, CAST(count(*) AS BIGINT) AS count
FROM w WHERE word <> ''
GROUP BY book, word
HAVING count(*) >= 2
