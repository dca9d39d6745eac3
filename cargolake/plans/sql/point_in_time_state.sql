--@standalone
-- Waybills as they stood at 2026-01-01 00:00:00.000000: latest change by pos among changes at or before it.
WITH ch AS (
    SELECT j->>'op_type' AS op_type, j->>'pos' AS pos,
           coalesce(CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END,
                    CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END) AS img
    FROM (SELECT TRY_CAST(value AS JSON) AS j FROM ogg_messages
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT')
    WHERE regexp_replace(j->>'table', '[A-Z]+\.', '', 'g') = 'tbl_waybill'
      AND j->>'op_ts' <= '2026-01-01 00:00:00.000000'
),
last AS (
    SELECT TRY_CAST(img->>'id' AS BIGINT) AS id, pos, img, op_type FROM ch
    WHERE img IS NOT NULL AND pos IS NOT NULL AND TRY_CAST(img->>'id' AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(img->>'id' AS BIGINT) ORDER BY pos DESC) = 1
)
SELECT id, pos AS seq, CAST(img AS MAP(VARCHAR, VARCHAR)) AS image FROM last
WHERE coalesce(op_type, '') NOT IN ('D', 'DELETE')
