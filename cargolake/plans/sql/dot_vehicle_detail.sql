-- One row per vehicle with an outlet assignment, from its greatest-id assignment.
, dv_codes AS (
    SELECT type, TRY_CAST(code AS BIGINT) AS code_num, code_desc FROM tbl_codes
    WHERE TRY_CAST(code AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, TRY_CAST(code AS BIGINT) ORDER BY id DESC) = 1
)
, dv_assign AS (
    SELECT transport_tool_id, dot_id, cdt FROM tbl_dot_transport_tool WHERE transport_tool_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transport_tool_id ORDER BY id DESC) = 1
)
, dv_cmap AS (
    SELECT dot_id, company_id FROM tbl_company_dot_map WHERE dot_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dot_id ORDER BY id DESC) = 1
)
SELECT v.id, v.brand, v.model, v.type, k9.code_desc AS type_name, TRY_CAST(trim(v.given_load) AS INTEGER) AS given_load,
       v.load_cn_unit, v.load_en_unit, v.buy_dt, v.license_plate, TRY_CAST(trim(v.state) AS INTEGER) AS state,
       k10.code_desc AS state_name, v.cdt, v.udt, v.remark,
       d.id AS dot_id, d.dot_number, d.dot_name, d.dot_addr, d.dot_gis_addr, d.dot_tel, d.manage_area_id, d.manage_area_gis,
       c.id AS company_id, c.company_name, c.city_id, c.company_number, c.company_addr, c.company_addr_gis, c.company_tel,
       c.is_sub_company, strftime(a.cdt, '%Y%m%d') AS day
FROM tbl_transport_tool v
JOIN dv_assign a ON a.transport_tool_id = v.id
LEFT JOIN tbl_dot d ON a.dot_id = d.id
LEFT JOIN dv_cmap m ON d.id = m.dot_id
LEFT JOIN tbl_company c ON m.company_id = c.id
LEFT JOIN dv_codes k9 ON k9.type = 9 AND v.type = k9.code_num
LEFT JOIN dv_codes k10 ON k10.type = 10 AND TRY_CAST(trim(v.state) AS INTEGER) = k10.code_num
