-- Station-hours labelled by the exact 0.33 and 0.66 quantiles of their arrival counts.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), h AS (
  SELECT station_id, date_trunc('hour', connection_time) AS hour_ts, count(*) AS n_sessions FROM u GROUP BY ALL
), q AS (
  SELECT quantile_cont(n_sessions, 0.33) AS q33, quantile_cont(n_sessions, 0.66) AS q66 FROM h
)
SELECT station_id, hour_ts, n_sessions, q33, q66,
       CASE WHEN n_sessions <= q33 THEN 0 WHEN n_sessions <= q66 THEN 1 ELSE 2 END AS label
FROM h, q
