-- Same-hour-yesterday forecast of network energy scored on the held-out final fifth of hours.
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
t AS (SELECT * FROM p WHERE pos >= floor(0.8 * n) AND pos >= 24),
m AS (SELECT avg(y) AS mu FROM t)
SELECT count(*) AS n_test,
       round_even(sqrt(avg((y - yhat) * (y - yhat))) * 10000.0, 0) / 10000.0 AS rmse,
       round_even(avg(abs(y - yhat)) * 10000.0, 0) / 10000.0 AS mae,
       CASE WHEN sum((y - m.mu) * (y - m.mu)) = 0 THEN NULL
            ELSE round_even((1.0 - sum((y - yhat) * (y - yhat)) / sum((y - m.mu) * (y - m.mu))) * 10000.0, 0) / 10000.0 END AS r2,
       round_even(avg(CASE WHEN y <> 0 THEN abs(y - yhat) / y * 100.0 END) * 100.0, 0) / 100.0 AS mape
FROM t, m
