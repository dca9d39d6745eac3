-- Detail rows of the bills created on 2026-05-31 (the day before as_of = 2026-06-01).
--@with express_bill_detail AS dsr
SELECT * FROM dsr
WHERE cdt >= TIMESTAMP '2026-05-31 00:00:00' AND cdt < TIMESTAMP '2026-06-01 00:00:00'
