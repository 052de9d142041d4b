-- Train, validation and test roles of each station's dense hourly series.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
a AS (SELECT station_id, date_trunc('hour', connection_time) AS hour_ts FROM k, q
      WHERE kwh_delivered < q.q AND station_id IS NOT NULL GROUP BY ALL),
g AS (SELECT station_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
      FROM a GROUP BY station_id),
s AS (SELECT station_id, hour_ts, row_number() OVER (PARTITION BY station_id ORDER BY hour_ts) - 1 AS pos,
             count(*) OVER (PARTITION BY station_id) AS n FROM g)
SELECT station_id, hour_ts, pos AS position,
       CASE WHEN pos < floor(floor(0.8 * n) * 0.9) THEN 'train' WHEN pos < floor(0.8 * n) THEN 'validation'
            ELSE 'test' END AS role
FROM s
