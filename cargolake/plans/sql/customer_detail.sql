-- Current customers with type label and lifetime shipping profile.
--@with sender_profile AS cd_profile
, cd_codes AS (
    SELECT type, TRY_CAST(code AS BIGINT) AS code_num, code_desc FROM tbl_codes
    WHERE TRY_CAST(code AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, TRY_CAST(code AS BIGINT) ORDER BY id DESC) = 1
)
SELECT c.id, c.name, c.tel, c.mobile, c.type, k.code_desc AS type_name, c.is_own_reg, c.reg_dt, c.reg_channel_id,
       c.state, c.cdt, c.udt, c.last_login_dt, c.remark, p.first_sender_id, p.last_sender_id, p.first_sender_cdt,
       p.last_sender_cdt, p.total_count, p.total_amount
FROM tbl_customer c
LEFT JOIN cd_codes k ON k.type = 16 AND c.type = k.code_num
LEFT JOIN cd_profile p ON c.id = p.ciid
