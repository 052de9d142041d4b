-- Three expanding-window folds over the dense network hourly series.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
a AS (SELECT date_trunc('hour', connection_time) AS hour_ts FROM k, q WHERE kwh_delivered < q.q GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a),
s AS (SELECT hour_ts, row_number() OVER (ORDER BY hour_ts) - 1 AS pos, count(*) OVER () AS n FROM g),
f AS (SELECT s.*, r.i AS fold, n - (3 - r.i) * floor(n / 4) AS start, floor(n / 4) AS sz FROM s CROSS JOIN range(3) r(i))
SELECT CAST(fold AS INTEGER) AS fold, hour_ts, pos AS position,
       CASE WHEN pos < start THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos < start + sz
