--@standalone
-- Occurrences of every word (case kept) over the trimmed, non-empty text lines.
WITH l AS (
    SELECT regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS line FROM text_lines WHERE value IS NOT NULL
)
SELECT word, count(*) AS total
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word FROM l WHERE line <> '')
GROUP BY word
