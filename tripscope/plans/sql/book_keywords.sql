-- The 20 words of each volume with the highest tf-idf, ties by word.
WITH w AS (
  SELECT book, unnest(regexp_split_to_array(
           lower(regexp_replace(value, '[^0-9A-Za-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')), '[^0-9a-z]+')) AS word
  FROM book_lines
),
counts AS (SELECT book, word, count(*) AS n FROM w WHERE word <> '' GROUP BY book, word),
held AS (SELECT word, count(*) AS books FROM counts GROUP BY word),
total AS (SELECT count(DISTINCT book) AS books FROM book_lines),
scored AS (
  SELECT book, word, n, round(n * ln(total.books / held.books), 6) AS tfidf
  FROM counts JOIN held USING (word) CROSS JOIN total
  WHERE held.books < total.books
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY tfidf DESC, word) AS rank FROM scored)
SELECT book, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS count, tfidf
FROM ranked WHERE rank <= 20
