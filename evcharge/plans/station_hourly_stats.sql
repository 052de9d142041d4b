-- Per station and connection hour: count, mean energy, stay and idle time (no gap filling).
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
)
SELECT station_id, date_trunc('hour', connection_time) AS hour_ts, count(*) AS n_sessions,
       avg(kwh_delivered) AS avg_kwh,
       avg(greatest(0.0, (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0)) AS avg_stay_hours,
       avg(greatest(0.0, (epoch_us(disconnect_time) - epoch_us(coalesce(done_charging_time, disconnect_time))) / 3600000000.0)) AS avg_idle_hours
FROM u GROUP BY ALL
