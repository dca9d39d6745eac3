--@standalone
-- Days named by the before and after images of express bill changes in the week from 2026-06-01.
WITH ch AS (
    SELECT j->>'pos' AS pos,
           CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before'->>'cdt' END AS b_cdt,
           CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after'->>'cdt' END AS a_cdt
    FROM (SELECT TRY_CAST(value AS JSON) AS j FROM ogg_messages
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT')
    WHERE regexp_replace(j->>'table', '[A-Z]+\.', '', 'g') = 'tbl_express_bill'
      AND j->>'op_ts' >= '2026-06-01' AND j->>'op_ts' < '2026-06-08'
),
named AS (
    SELECT pos, strftime(TRY_STRPTIME(trim(b_cdt), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS day FROM ch
    UNION ALL
    SELECT pos, strftime(TRY_STRPTIME(trim(a_cdt), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') FROM ch
)
SELECT day, count(DISTINCT pos) AS changes FROM named WHERE day IS NOT NULL GROUP BY day
