--@standalone
-- Envelope fields of every parsable GoldenGate record, images as text maps.
WITH r AS (
    SELECT kafka_partition, kafka_offset, TRY_CAST(value AS JSON) AS j FROM ogg_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
)
SELECT kafka_partition, kafka_offset, j->>'table' AS "table", j->>'op_type' AS op_type, j->>'op_ts' AS op_ts,
       j->>'current_ts' AS current_ts, j->>'pos' AS pos,
       CASE WHEN json_type(j->'before') = 'OBJECT' THEN CAST(j->'before' AS MAP(VARCHAR, VARCHAR)) END AS before,
       CASE WHEN json_type(j->'after') = 'OBJECT' THEN CAST(j->'after' AS MAP(VARCHAR, VARCHAR)) END AS after
FROM r
