-- Per day: bill count, and the spread of the day's bills over each dimension, one dimension at a time.
--@with express_bill_detail AS ebd
, ebd_days AS (SELECT day, count(*) AS total FROM ebd WHERE day IS NOT NULL GROUP BY day)
, ebd_type AS (SELECT day, count(*) AS n FROM ebd WHERE day IS NOT NULL GROUP BY day, type)
, ebd_dot AS (SELECT day, count(*) AS n FROM ebd WHERE day IS NOT NULL GROUP BY day, dot_id)
, ebd_channel AS (SELECT day, count(*) AS n FROM ebd WHERE day IS NOT NULL GROUP BY day, order_channel_id)
, ebd_terminal AS (SELECT day, count(*) AS n FROM ebd WHERE day IS NOT NULL GROUP BY day, order_terminal_type)
, s_type AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av FROM ebd_type GROUP BY day)
, s_dot AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av FROM ebd_dot GROUP BY day)
, s_channel AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av FROM ebd_channel GROUP BY day)
, s_terminal AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av FROM ebd_terminal GROUP BY day)
SELECT d.day AS id, CAST(d.total AS BIGINT) AS total,
       CAST(t.mx AS BIGINT) AS max_type_total, CAST(t.mn AS BIGINT) AS min_type_total, CAST(t.av AS DOUBLE) AS avg_type_total,
       CAST(o.mx AS BIGINT) AS max_dot_total, CAST(o.mn AS BIGINT) AS min_dot_total, CAST(o.av AS DOUBLE) AS avg_dot_total,
       CAST(c.mx AS BIGINT) AS max_channel_total, CAST(c.mn AS BIGINT) AS min_channel_total, CAST(c.av AS DOUBLE) AS avg_channel_total,
       CAST(r.mx AS BIGINT) AS max_terminal_total, CAST(r.mn AS BIGINT) AS min_terminal_total, CAST(r.av AS DOUBLE) AS avg_terminal_total
FROM ebd_days d
JOIN s_type t USING (day) JOIN s_dot o USING (day) JOIN s_channel c USING (day) JOIN s_terminal r USING (day)
