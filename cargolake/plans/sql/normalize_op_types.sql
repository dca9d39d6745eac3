--@standalone
-- Raw operation codes of parsable records of both topics, mapped to insert/update/delete, with record counts.
WITH ev AS (
    SELECT 'ogg' AS source, TRY_CAST(value AS JSON)->>'op_type' AS raw_op FROM ogg_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT 'canal', TRY_CAST(value AS JSON)->>'type' FROM canal_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
)
SELECT source, raw_op,
       CASE WHEN raw_op IN ('U', 'UPDATE') THEN 'update' WHEN raw_op IN ('D', 'DELETE') THEN 'delete' ELSE 'insert' END AS op,
       count(*) AS records
FROM ev GROUP BY ALL
