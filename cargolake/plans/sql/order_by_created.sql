-- The 100 earliest-created bills, NULL creation times first, ties by id.
SELECT CAST(row_number() OVER (ORDER BY cdt ASC NULLS FIRST, id ASC) AS INTEGER) AS rank, id, cdt
FROM tbl_express_bill
ORDER BY cdt ASC NULLS FIRST, id ASC
LIMIT 100
