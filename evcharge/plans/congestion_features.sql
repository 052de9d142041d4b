-- Classifier rows per observed station-hour: calendar cycles, means, row lags, trailing mean and label.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), h AS (
  SELECT station_id, date_trunc('hour', connection_time) AS hour_ts, count(*) AS n_sessions,
         avg(kwh_delivered) AS avg_kwh,
         avg(greatest(0.0, (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0)) AS avg_stay_hours,
         avg(greatest(0.0, (epoch_us(disconnect_time) - epoch_us(coalesce(done_charging_time, disconnect_time))) / 3600000000.0)) AS avg_idle_hours
  FROM u GROUP BY ALL
), q AS (
  SELECT quantile_cont(n_sessions, 0.33) AS q33, quantile_cont(n_sessions, 0.66) AS q66 FROM h
)
SELECT station_id, hour_ts,
       sin(2 * pi() * hour(hour_ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(hour_ts) / 24.0) AS hour_cos,
       sin(2 * pi() * (isodow(hour_ts) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(hour_ts) - 1) / 7.0) AS dow_cos,
       sin(2 * pi() * (month(hour_ts) - 1) / 12.0) AS month_sin, cos(2 * pi() * (month(hour_ts) - 1) / 12.0) AS month_cos,
       CASE WHEN isodow(hour_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       avg_kwh, avg_stay_hours, avg_idle_hours,
       CAST(coalesce(lag(n_sessions, 1) OVER w, 0) AS DOUBLE) AS lag_1,
       CAST(coalesce(lag(n_sessions, 24) OVER w, 0) AS DOUBLE) AS lag_24,
       coalesce(avg(n_sessions) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0.0) AS roll_6,
       CASE WHEN n_sessions <= q33 THEN 0 WHEN n_sessions <= q66 THEN 1 ELSE 2 END AS label
FROM h, q
WINDOW w AS (PARTITION BY station_id ORDER BY hour_ts)
