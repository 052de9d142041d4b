-- Three-fold expanding backtest of the same-hour-yesterday network energy forecast.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
a AS (SELECT date_trunc('hour', connection_time) AS hour_ts, sum(kwh_delivered) AS total_kwh
      FROM k, q WHERE kwh_delivered < q.q GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a),
s AS (SELECT g.hour_ts, coalesce(a.total_kwh, 0.0) AS y, row_number() OVER (ORDER BY g.hour_ts) - 1 AS pos,
             count(*) OVER () AS n FROM g LEFT JOIN a USING (hour_ts)),
p AS (SELECT s.*, lag(y, 24) OVER (ORDER BY pos) AS yhat FROM s),
f AS (SELECT p.*, r.i AS fold, n - (3 - r.i) * floor(n / 4) AS start, floor(n / 4) AS sz FROM p CROSS JOIN range(3) r(i)),
t AS (SELECT * FROM f WHERE pos >= start AND pos < start + sz AND pos >= 24),
m AS (SELECT fold, sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae,
             avg(CASE WHEN y <> 0 THEN abs(y - yhat) / y * 100.0 END) AS mape FROM t GROUP BY fold)
SELECT CAST(fold AS INTEGER) AS fold, rmse, mae, mape,
       avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std,
       avg(mae) OVER () AS mae_mean, stddev_pop(mae) OVER () AS mae_std, avg(mape) OVER () AS mape_mean
FROM m
