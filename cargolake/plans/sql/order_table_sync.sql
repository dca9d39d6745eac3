--@standalone
-- Orders keyed by id, then ids 3 and 4 patched and ids 1, 2 and 3 deleted.
WITH o AS (
    SELECT DISTINCT TRY_CAST(j->>'id' AS BIGINT) AS id,
           TRY_STRPTIME(regexp_replace(j->>'timestamp', '^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})\.(\d{2})Z$', '\1 \2:\3:\4'),
                        '%Y-%m-%d %H:%M:%S') AS order_ts,
           j->>'category' AS category, j->>'areaName' AS area_name, TRY_CAST(j->>'money' AS DECIMAL(18, 2)) AS money
    FROM (SELECT DISTINCT TRY_CAST(value AS JSON) AS j FROM order_lines
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT')
)
SELECT id,
       CASE WHEN id IN (3, 4) THEN TIMESTAMP '2026-01-01 00:00:00' ELSE order_ts END AS order_ts,
       category, area_name,
       CASE WHEN id IN (3, 4) THEN CAST(99.50 AS DECIMAL(18, 2)) ELSE money END AS money
FROM o WHERE id IS NOT NULL AND id NOT IN (1, 2, 3)
