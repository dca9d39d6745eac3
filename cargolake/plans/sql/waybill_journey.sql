-- Every waybill with its order and the sums of its legs.
, orders AS (
    SELECT express_number, cdt FROM tbl_express_bill QUALIFY row_number() OVER (PARTITION BY express_number ORDER BY id DESC) = 1
), ways AS (
    SELECT w.id, w.waybill_number, o.cdt AS ordered_at, count(r.id) AS legs, CAST(sum(r.distance) AS BIGINT) AS distance,
           min(r.start_vehicle_dt) AS first_departure, max(r.actual_arrivals_dt) AS last_arrival,
           count(r.id) > 0 AND count(r.id) = count(r.actual_arrivals_dt) AS arrived, any_value(w.timeout_dt) AS due
    FROM tbl_waybill w LEFT JOIN orders o ON o.express_number = w.express_bill_number
    LEFT JOIN tbl_transport_record r ON r.pw_waybill_number = w.waybill_number
    GROUP BY w.id, w.waybill_number, o.cdt
)
SELECT id, waybill_number, ordered_at, legs, distance, first_departure, last_arrival, arrived,
       CASE WHEN arrived THEN CAST(trunc(epoch(last_arrival - first_departure) / 60) AS BIGINT) END AS transit_minutes,
       CASE WHEN arrived THEN last_arrival > TRY_STRPTIME(due, '%Y-%m-%d %H:%M:%S') END AS late
FROM ways
