-- Sessions with both times and positive energy, clipped stay and idle hours, connection hour and weekday.
SELECT session_id, station_id, connection_time, disconnect_time, kwh_delivered,
       greatest(0.0, (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0) AS stay_hours,
       greatest(0.0, (epoch_us(disconnect_time) - epoch_us(coalesce(done_charging_time, disconnect_time))) / 3600000000.0) AS idle_hours,
       date_trunc('hour', connection_time) AS hour_ts, CAST(isodow(connection_time) - 1 AS INTEGER) AS weekday
FROM charge_sessions
WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
  AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
