-- Parcels matching a conjunction of comparison, range, list and null predicates.
SELECT id, cid, name, weight, actual_amount FROM tbl_express_package
WHERE weight > 5 AND actual_amount BETWEEN 10 AND 100 AND name IN ('electronics', 'parts')
  AND is_fragile IS NOT NULL AND (coupon_amount = 0 OR coupon_id IS NOT NULL)
