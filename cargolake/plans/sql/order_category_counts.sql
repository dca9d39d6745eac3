--@standalone
-- Parsable order lines per exact category (NULL its own group), plus a '*' total.
WITH o AS (
    SELECT TRY_CAST(value AS JSON)->>'category' AS category FROM order_lines
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
)
SELECT category, count(*) AS orders FROM o GROUP BY category
UNION ALL
SELECT '*', count(*) FROM o
