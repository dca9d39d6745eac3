--@standalone
-- Distinct changes and raw records per table, change day and operation of the GoldenGate topic.
WITH ev AS (
    SELECT regexp_replace(j->>'table', '[A-Z]+\.', '', 'g') AS table_name,
           TRY_CAST(substr(j->>'op_ts', 1, 10) AS DATE) AS day,
           CASE WHEN j->>'op_type' IN ('U', 'UPDATE') THEN 'update' WHEN j->>'op_type' IN ('D', 'DELETE') THEN 'delete'
                ELSE 'insert' END AS op,
           j->>'pos' AS pos
    FROM (SELECT TRY_CAST(value AS JSON) AS j FROM ogg_messages
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT')
)
SELECT table_name, day, op, count(DISTINCT pos) AS changes, count(*) AS records
FROM ev GROUP BY ALL
