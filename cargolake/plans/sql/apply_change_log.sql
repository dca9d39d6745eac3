--@standalone
-- Express bill changes of the GoldenGate topic, typed; the table as of 2026-01-01 and the later batch.
WITH ok AS (
    SELECT TRY_CAST(value AS JSON) AS j FROM ogg_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
),
ch AS (
    SELECT j->>'op_type' AS op_type, j->>'op_ts' AS op_ts, j->>'pos' AS pos,
           coalesce(CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END,
                    CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END) AS img
    FROM ok
    WHERE regexp_replace(j->>'table', '[A-Z]+\.', '', 'g') = 'tbl_express_bill'
),
typed AS (
    SELECT TRY_CAST(img->>'id' AS BIGINT) AS id,
           img->>'express_number' AS express_number,
           TRY_CAST(img->>'cid' AS BIGINT) AS cid,
           TRY_CAST(img->>'eid' AS BIGINT) AS eid,
           TRY_CAST(img->>'order_channel_id' AS BIGINT) AS order_channel_id,
           TRY_STRPTIME(trim(img->>'order_dt'), '%Y-%m-%d %H:%M:%S') AS order_dt,
           TRY_CAST(img->>'order_terminal_type' AS INTEGER) AS order_terminal_type,
           TRY_CAST(img->>'order_terminal_os_type' AS INTEGER) AS order_terminal_os_type,
           TRY_STRPTIME(trim(img->>'reserve_dt'), '%Y-%m-%d %H:%M:%S') AS reserve_dt,
           TRY_CAST(img->>'is_collect_package_timeout' AS INTEGER) AS is_collect_package_timeout,
           TRY_STRPTIME(trim(img->>'timeout_dt'), '%Y-%m-%d %H:%M:%S') AS timeout_dt,
           TRY_CAST(img->>'type' AS INTEGER) AS type,
           TRY_STRPTIME(trim(img->>'cdt'), '%Y-%m-%d %H:%M:%S') AS cdt,
           TRY_STRPTIME(trim(img->>'udt'), '%Y-%m-%d %H:%M:%S') AS udt,
           img->>'remark' AS remark,
           CASE WHEN op_type IN ('U', 'UPDATE') THEN 'update' WHEN op_type IN ('D', 'DELETE') THEN 'delete' ELSE 'insert' END AS op,
           pos, op_ts
    FROM ch WHERE img IS NOT NULL AND pos IS NOT NULL
),
target AS (
    SELECT * FROM typed WHERE op_ts < '2026-01-01' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1 AND op <> 'delete'
),
batch AS (SELECT * FROM typed WHERE op_ts >= '2026-01-01'),
last AS (
    SELECT * FROM typed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1
)
SELECT id, express_number, cid, eid, order_channel_id, order_dt, order_terminal_type, order_terminal_os_type, reserve_dt, is_collect_package_timeout, timeout_dt, type, cdt, udt, remark FROM last WHERE op <> 'delete'
