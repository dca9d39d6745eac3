-- Waybills past their deadline at the latest change time of the topic, without those whose legs have all arrived.
, clock AS (
    SELECT max(TRY_CAST(TRY_CAST(value AS JSON)->>'op_ts' AS TIMESTAMP)) AS now
    FROM ogg_messages WHERE value IS NOT NULL AND json_valid(value)
), legs AS (
    SELECT pw_waybill_number AS number, id, actual_arrivals_dt IS NOT NULL AS arrived, sw_id, ew_id,
           row_number() OVER (PARTITION BY pw_waybill_number ORDER BY start_vehicle_dt DESC NULLS LAST, id DESC) AS place
    FROM tbl_transport_record WHERE pw_waybill_number IS NOT NULL
), due AS (
    SELECT id, waybill_number, cid, TRY_STRPTIME(timeout_dt, '%Y-%m-%d %H:%M:%S') AS timeout_dt FROM tbl_waybill
)
SELECT d.id, any_value(d.waybill_number) AS waybill_number, any_value(d.cid) AS cid, any_value(d.timeout_dt) AS timeout_dt,
       CAST(floor(epoch(any_value(now) - any_value(d.timeout_dt)) / 60) AS BIGINT) AS overdue_minutes,
       count(l.id) AS legs, count(l.id) FILTER (l.arrived) AS arrived_legs,
       max(CASE WHEN l.arrived THEN l.ew_id ELSE l.sw_id END) FILTER (l.place = 1) AS last_warehouse_id
FROM due d JOIN clock ON d.timeout_dt < now LEFT JOIN legs l ON l.number = d.waybill_number
GROUP BY d.id HAVING count(l.id) = 0 OR count(l.id) FILTER (l.arrived) < count(l.id)
