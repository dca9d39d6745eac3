-- Customer type labels with a default, and the next registration channel number.
SELECT id, type, CASE type WHEN 1 THEN 'individual' WHEN 2 THEN 'business' ELSE 'other' END AS type_label,
       TRY_CAST(reg_channel_id AS INTEGER) + 1 AS reg_channel_next
FROM tbl_customer
