-- After a full rebuild the stored report equals the daily express bill report.
--@with express_bill_daily_report AS fsr
SELECT * FROM fsr
