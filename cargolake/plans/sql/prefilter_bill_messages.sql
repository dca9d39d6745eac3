--@standalone
-- Records whose table field names an express bill or waybill table.
SELECT msg_key, value, topic, kafka_partition, kafka_offset, kafka_ts FROM ogg_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
  AND regexp_replace(TRY_CAST(value AS JSON)->>'table', '[A-Z]+\.', '', 'g') IN ('tbl_express_bill', 'tbl_waybill')
