-- Sessions plugged in at each app request's instant, per station.
WITH r AS (SELECT request_id, coalesce(arrival_time, requested_at) AS instant FROM app_requests),
s AS (SELECT * FROM charge_sessions
      WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL)
SELECT r.request_id, r.instant, s.station_id, count(*) AS active_sessions
FROM r JOIN s ON s.connection_time <= r.instant AND r.instant < s.disconnect_time
GROUP BY ALL
