-- Hourly energy-model features: calendar cycles, demand, trailing means, lags and weather.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
c AS (SELECT date_trunc('hour', connection_time) AS hour_ts, kwh_delivered,
             greatest(0.0, (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0) AS stay,
             greatest(0.0, (epoch_us(disconnect_time) - epoch_us(coalesce(done_charging_time, disconnect_time))) / 3600000000.0) AS idle
      FROM k, q WHERE kwh_delivered < q.q),
a AS (SELECT hour_ts, sum(kwh_delivered) AS total_kwh, count(*) AS n, avg(stay) AS s, avg(idle) AS i FROM c GROUP BY hour_ts),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a),
net AS (SELECT g.hour_ts, coalesce(a.total_kwh, 0.0) AS total_kwh, coalesce(a.n, 0) AS session_count,
               coalesce(a.s, 0.0) AS avg_stay_hours, coalesce(a.i, 0.0) AS avg_idle_hours
        FROM g LEFT JOIN a USING (hour_ts))
SELECT n.hour_ts,
       sin(2 * pi() * hour(n.hour_ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(n.hour_ts) / 24.0) AS hour_cos,
       sin(2 * pi() * (isodow(n.hour_ts) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(n.hour_ts) - 1) / 7.0) AS dow_cos,
       sin(2 * pi() * (month(n.hour_ts) - 1) / 12.0) AS month_sin, cos(2 * pi() * (month(n.hour_ts) - 1) / 12.0) AS month_cos,
       sin(2 * pi() * weekofyear(n.hour_ts) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(n.hour_ts) / 52.0) AS week_cos,
       CASE WHEN isodow(n.hour_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       n.session_count, n.avg_stay_hours, n.avg_idle_hours,
       coalesce(avg(n.total_kwh) OVER (ORDER BY n.hour_ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS kwh_roll3,
       coalesce(avg(n.total_kwh) OVER (ORDER BY n.hour_ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0.0) AS kwh_roll6,
       coalesce(lag(n.total_kwh, 1) OVER (ORDER BY n.hour_ts), 0.0) AS kwh_lag1,
       coalesce(lag(n.total_kwh, 2) OVER (ORDER BY n.hour_ts), 0.0) AS kwh_lag2,
       coalesce(lag(n.total_kwh, 24) OVER (ORDER BY n.hour_ts), 0.0) AS kwh_lag24,
       coalesce(lag(n.total_kwh, 168) OVER (ORDER BY n.hour_ts), 0.0) AS kwh_lag168,
       coalesce(w.temperature_c, 20.0) AS temperature_c, coalesce(w.humidity_pct, 50.0) AS humidity_pct,
       coalesce(w.rain_mm, 0.0) AS rain_mm, n.total_kwh AS target
FROM net n LEFT JOIN weather_hours w ON w.hour_ts = n.hour_ts
