-- Vehicles projected: rename, strict integer casts of trimmed text, date part and a literal tag.
SELECT TRY_CAST(img->>'id' AS BIGINT) AS id, img->>'license_plate' AS plate,
       CASE WHEN regexp_full_match(trim(img->>'given_load'), '[+-]?[0-9]+') THEN TRY_CAST(trim(img->>'given_load') AS INTEGER) END AS given_load,
       CASE WHEN regexp_full_match(trim(img->>'state'), '[+-]?[0-9]+') THEN TRY_CAST(trim(img->>'state') AS INTEGER) END AS state,
       CAST(TRY_STRPTIME(trim(img->>'buy_dt'), '%Y-%m-%d %H:%M:%S') AS DATE) AS buy_day,
       'fleet' AS source
FROM ogg_live WHERE table_name = 'tbl_transport_tool'
