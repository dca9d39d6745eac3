-- The first 50 couriers by id with dot_id = 1 and state = 1.
SELECT id, name, dot_id, state FROM tbl_courier WHERE dot_id = 1 AND state = 1 ORDER BY id LIMIT 50
