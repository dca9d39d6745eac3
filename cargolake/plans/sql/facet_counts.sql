-- Hits and per-value counts of channel and terminal over waybills with transform_type = 1.
, fc AS (SELECT * FROM tbl_waybill WHERE transform_type = 1)
SELECT '_total' AS field, CAST(NULL AS VARCHAR) AS value, count(*) AS hits FROM fc
UNION ALL
SELECT 'order_channel_id', CAST(order_channel_id AS VARCHAR), count(*) FROM fc GROUP BY order_channel_id
UNION ALL
SELECT 'order_terminal_type', CAST(order_terminal_type AS VARCHAR), count(*) FROM fc GROUP BY order_terminal_type
