-- Every second boundary of a vehicle's month, with the number of drives under way from there to the next one.
, drive AS (
    SELECT r.id, r.transport_tool_id AS tool, start_vehicle_dt AS a, coalesce(actual_arrivals_dt, predict_arrivals_dt) AS b
    FROM tbl_transport_record r JOIN tbl_transport_tool t ON t.id = r.transport_tool_id
    WHERE start_vehicle_dt < coalesce(actual_arrivals_dt, predict_arrivals_dt)
), months AS (
    SELECT m AS month, m + INTERVAL 1 MONTH AS next FROM (
        SELECT unnest(generate_series(date_trunc('month', min(a)), max(b) - INTERVAL 1 SECOND, INTERVAL 1 MONTH)) AS m FROM drive)
), part AS (
    SELECT d.id, d.tool, m.month, greatest(d.a, m.month) AS a, least(d.b, m.next) AS b
    FROM drive d JOIN months m ON d.a < m.next AND d.b > m.month
), span AS (
    SELECT tool, month, moment, lead(moment) OVER (PARTITION BY tool, month ORDER BY moment) AS upto
    FROM (SELECT tool, month, a AS moment FROM part UNION SELECT tool, month, b FROM part)
), busy AS (
    SELECT s.tool, s.month, s.moment, epoch(s.upto - s.moment) AS secs, count(*) AS n
    FROM span s JOIN part p ON p.tool = s.tool AND p.month = s.month AND p.a <= s.moment AND p.b >= s.upto
    GROUP BY ALL
), road AS (
    SELECT tool, month, sum(secs) AS road, coalesce(sum(secs) FILTER (n >= 2), 0) AS twice FROM busy GROUP BY tool, month
), drives AS (
    SELECT tool, month, count(*) AS drives FROM part GROUP BY tool, month
)
SELECT t.id AS transport_tool_id, strftime(m.month, '%Y-%m') AS month, t.license_plate, coalesce(d.drives, 0) AS drives,
       CAST(coalesce(r.road, 0) AS BIGINT) AS road_seconds, CAST(coalesce(r.twice, 0) AS BIGINT) AS double_booked_seconds,
       coalesce(r.road, 0) / epoch(m.next - m.month) AS utilization
FROM tbl_transport_tool t CROSS JOIN months m
LEFT JOIN drives d ON d.tool = t.id AND d.month = m.month LEFT JOIN road r ON r.tool = t.id AND r.month = m.month
