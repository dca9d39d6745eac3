--@standalone
-- Every line that is one JSON object, fields as written.
SELECT j->>'areaName' AS areaName, j->>'category' AS category, TRY_CAST(j->>'id' AS BIGINT) AS id,
       j->>'money' AS money, j->>'timestamp' AS "timestamp"
FROM (SELECT TRY_CAST(value AS JSON) AS j FROM order_lines
      WHERE value IS NOT NULL AND json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT')
