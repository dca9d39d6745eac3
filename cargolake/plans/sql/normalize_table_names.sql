--@standalone
-- Raw table names of parsable records of both topics, mapped to warehouse names, with record counts.
WITH ev AS (
    SELECT 'ogg' AS source, TRY_CAST(value AS JSON)->>'table' AS raw_table FROM ogg_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT 'canal', TRY_CAST(value AS JSON)->>'table' FROM canal_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
)
SELECT source, raw_table,
       CASE WHEN source = 'ogg' THEN regexp_replace(raw_table, '[A-Z]+\.', '', 'g')
            WHEN starts_with(raw_table, 'crm_') THEN 'tbl_' || substr(raw_table, 5)
            ELSE raw_table END AS table_name,
       count(*) AS records
FROM ev GROUP BY ALL
