-- Per day: spread of the warehouse_detail rows over each dimension, one dimension at a time.
--@with warehouse_detail AS rd
, rd_days AS (SELECT day, count(*) AS total FROM rd WHERE day IS NOT NULL GROUP BY day)
, rd_sw AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, sw_id) GROUP BY day)
, rd_dot AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, dot_id) GROUP BY day)
, rd_route AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, route_id) GROUP BY day)
, rd_ctype AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, ctype) GROUP BY day)
, rd_package AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, package_id) GROUP BY day)
, rd_area AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, area_id) GROUP BY day)
, rd_company AS (SELECT day, max(n) AS mx, min(n) AS mn, round(avg(n)) AS av, sum(n) AS sm FROM (SELECT day, count(*) AS n FROM rd WHERE day IS NOT NULL GROUP BY day, company_id) GROUP BY day)
SELECT d.day AS id,
       CAST(rd_sw.mx AS BIGINT) AS max_sw_total,
       CAST(rd_sw.mn AS BIGINT) AS min_sw_total,
       CAST(rd_sw.av AS DOUBLE) AS avg_sw_total,
       CAST(rd_dot.mx AS BIGINT) AS max_dot_total,
       CAST(rd_dot.mn AS BIGINT) AS min_dot_total,
       CAST(rd_dot.av AS DOUBLE) AS avg_dot_total,
       CAST(rd_route.mx AS BIGINT) AS max_route_total,
       CAST(rd_route.mn AS BIGINT) AS min_route_total,
       CAST(rd_route.av AS DOUBLE) AS avg_route_total,
       CAST(rd_ctype.mx AS BIGINT) AS max_ctype_total,
       CAST(rd_ctype.mn AS BIGINT) AS min_ctype_total,
       CAST(rd_ctype.av AS DOUBLE) AS avg_ctype_total,
       CAST(rd_package.mx AS BIGINT) AS max_package_total,
       CAST(rd_package.mn AS BIGINT) AS min_package_total,
       CAST(rd_package.av AS DOUBLE) AS avg_package_total,
       CAST(rd_area.mx AS BIGINT) AS max_area_total,
       CAST(rd_area.mn AS BIGINT) AS min_area_total,
       CAST(rd_area.av AS DOUBLE) AS avg_area_total,
       CAST(rd_company.mx AS BIGINT) AS max_company_total,
       CAST(rd_company.mn AS BIGINT) AS min_company_total,
       CAST(rd_company.av AS DOUBLE) AS avg_company_total
FROM rd_days d JOIN rd_sw USING (day) JOIN rd_dot USING (day) JOIN rd_route USING (day) JOIN rd_ctype USING (day) JOIN rd_package USING (day) JOIN rd_area USING (day) JOIN rd_company USING (day)
