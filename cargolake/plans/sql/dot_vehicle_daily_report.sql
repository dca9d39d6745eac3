-- Per day: spread of the dot_vehicle_detail rows over each dimension, one dimension at a time.
--@with dot_vehicle_detail AS rd
, rd_days AS (SELECT day, count(*) AS total FROM rd WHERE day IS NOT NULL GROUP BY day)
, rd_dot AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, dot_id) GROUP BY day)
, rd_city AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, city_id) GROUP BY day)
, rd_company AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, company_id) GROUP BY day)
SELECT d.day AS id,
       CAST(rd_dot.sm AS BIGINT) AS sum_dot_total,
       CAST(rd_dot.mx AS BIGINT) AS max_dot_total,
       CAST(rd_dot.mn AS BIGINT) AS min_dot_total,
       CAST(rd_dot.av AS DOUBLE) AS avg_dot_total,
       CAST(rd_city.sm AS BIGINT) AS sum_city_total,
       CAST(rd_city.mx AS BIGINT) AS max_city_total,
       CAST(rd_city.mn AS BIGINT) AS min_city_total,
       CAST(rd_city.av AS DOUBLE) AS avg_city_total,
       CAST(rd_company.sm AS BIGINT) AS sum_company_total,
       CAST(rd_company.mx AS BIGINT) AS max_company_total,
       CAST(rd_company.mn AS BIGINT) AS min_company_total,
       CAST(rd_company.av AS DOUBLE) AS avg_company_total
FROM rd_days d JOIN rd_dot USING (day) JOIN rd_city USING (day) JOIN rd_company USING (day)
