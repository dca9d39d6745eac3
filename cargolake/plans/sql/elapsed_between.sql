-- Elapsed time, earlier/later, in-effect flag and shifted times of every transport record.
SELECT id,
       date_diff('millisecond', start_vehicle_dt, predict_arrivals_dt) AS elapsed_ms,
       CAST(trunc(date_diff('millisecond', start_vehicle_dt, predict_arrivals_dt) / 86400000.0) AS BIGINT) AS elapsed_days,
       CASE WHEN start_vehicle_dt IS NULL THEN predict_arrivals_dt WHEN predict_arrivals_dt IS NULL THEN start_vehicle_dt
            ELSE least(start_vehicle_dt, predict_arrivals_dt) END AS earlier,
       CASE WHEN start_vehicle_dt IS NULL THEN predict_arrivals_dt WHEN predict_arrivals_dt IS NULL THEN start_vehicle_dt
            ELSE greatest(start_vehicle_dt, predict_arrivals_dt) END AS later,
       CASE WHEN start_vehicle_dt IS NULL OR predict_arrivals_dt IS NULL THEN NULL
            ELSE start_vehicle_dt <= TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00' <= predict_arrivals_dt END AS in_effect,
       CASE WHEN predict_arrivals_dt IS NULL THEN NULL ELSE start_vehicle_dt + INTERVAL 1 DAY END AS start_plus_1d,
       CASE WHEN start_vehicle_dt IS NULL THEN NULL ELSE predict_arrivals_dt - INTERVAL 30 MINUTE END AS arrival_minus_30m
FROM tbl_transport_record
