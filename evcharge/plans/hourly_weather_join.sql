-- Weather of every network demand hour with defaults for missing readings.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
a AS (SELECT date_trunc('hour', connection_time) AS hour_ts FROM k, q WHERE kwh_delivered < q.q GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a)
SELECT g.hour_ts, coalesce(w.temperature_c, 20.0) AS temperature_c, coalesce(w.humidity_pct, 50.0) AS humidity_pct,
       coalesce(w.rain_mm, 0.0) AS rain_mm, w.hour_ts IS NOT NULL AS weather_found
FROM g LEFT JOIN weather_hours w USING (hour_ts)
