-- Minutes until the first plugged-in vehicle at the requested station leaves.
WITH r AS (SELECT request_id, station_id, arrival_time, coalesce(arrival_time, requested_at) AS instant FROM app_requests),
s AS (SELECT * FROM charge_sessions WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL),
f AS (
  SELECT r.request_id, min(s.disconnect_time) AS first_free
  FROM r JOIN s ON s.station_id = r.station_id AND s.connection_time <= r.instant AND r.instant < s.disconnect_time
  GROUP BY r.request_id
), w AS (
  SELECT r.request_id, r.station_id, r.arrival_time,
         coalesce((epoch_us(f.first_free) - epoch_us(r.instant)) / 60000000.0, 0.0) AS w
  FROM r LEFT JOIN f USING (request_id)
)
SELECT request_id, station_id, arrival_time, round_even(w * 100.0, 0) / 100.0 AS wait_minutes,
       CASE WHEN w > 5 THEN 'Busy' ELSE 'Available' END AS status
FROM w
