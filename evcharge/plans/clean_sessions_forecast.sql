-- Distinct usable sessions with energy strictly below the exact 0.99 quantile.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k)
SELECT session_id, station_id, connection_time, disconnect_time, done_charging_time, kwh_delivered,
       greatest(0.0, (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0) AS stay_hours,
       greatest(0.0, (epoch_us(disconnect_time) - epoch_us(coalesce(done_charging_time, disconnect_time))) / 3600000000.0) AS idle_hours
FROM k, q WHERE kwh_delivered < q.q
