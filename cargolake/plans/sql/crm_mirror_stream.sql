-- Live rows of the three CRM tables with the change that decided them.
SELECT table_name, id, es, batch_id, CAST(row_pos AS INTEGER) AS row_pos, CAST(img AS MAP(VARCHAR, VARCHAR)) AS image
FROM canal_live
