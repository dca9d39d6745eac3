--@standalone
-- One row per element of data of every parsable, non-DDL Canal event.
WITH r AS (
    SELECT kafka_partition, kafka_offset, TRY_CAST(value AS JSON) AS j FROM canal_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
),
e AS (
    SELECT *, CASE WHEN json_type(j->'data') = 'ARRAY' THEN json_array_length(j->'data') ELSE 0 END AS n
    FROM r WHERE coalesce(TRY_CAST(j->>'isDdl' AS BOOLEAN), false) = false
),
x AS (SELECT *, unnest(range(CAST(n AS BIGINT))) AS row_pos FROM e WHERE n > 0)
SELECT kafka_partition, kafka_offset, j->>'table' AS "table", j->>'type' AS type, j->>'database' AS database,
       TRY_CAST(j->>'es' AS BIGINT) AS es, TRY_CAST(j->>'id' AS BIGINT) AS batch_id, CAST(row_pos AS INTEGER) AS row_pos,
       CAST(json_extract(j, '$.data[' || row_pos || ']') AS MAP(VARCHAR, VARCHAR)) AS data,
       CASE WHEN json_type(json_extract(j, '$.old[' || row_pos || ']')) = 'OBJECT'
            THEN CAST(json_extract(j, '$.old[' || row_pos || ']') AS MAP(VARCHAR, VARCHAR)) END AS old
FROM x
