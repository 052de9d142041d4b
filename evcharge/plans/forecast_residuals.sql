-- Actual minus same-hour-yesterday energy for every held-out hour.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
a AS (SELECT date_trunc('hour', connection_time) AS hour_ts, sum(kwh_delivered) AS total_kwh
      FROM k, q WHERE kwh_delivered < q.q GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a),
s AS (SELECT g.hour_ts, coalesce(a.total_kwh, 0.0) AS y, row_number() OVER (ORDER BY g.hour_ts) - 1 AS pos,
             count(*) OVER () AS n FROM g LEFT JOIN a USING (hour_ts)),
p AS (SELECT s.*, lag(y, 24) OVER (ORDER BY pos) AS yhat FROM s)
SELECT hour_ts, y AS actual, yhat AS predicted, y - yhat AS residual
FROM p WHERE pos >= floor(0.8 * n) AND pos >= 24
