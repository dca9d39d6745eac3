--@standalone
-- The image of every parsable GoldenGate record that carries one (after, else before).
WITH r AS (
    SELECT kafka_partition, kafka_offset, TRY_CAST(value AS JSON) AS j FROM ogg_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
),
i AS (
    SELECT kafka_partition, kafka_offset, j->>'table' AS "table", j->>'pos' AS pos,
           coalesce(CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END,
                    CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END) AS img
    FROM r
)
SELECT kafka_partition, kafka_offset, "table", pos, TRY_CAST(img->>'id' AS BIGINT) AS id, CAST(img AS MAP(VARCHAR, VARCHAR)) AS image
FROM i WHERE img IS NOT NULL
