-- Dense hourly demand per station from forecast-clean sessions, empty hours as zeros.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
c AS (SELECT station_id, date_trunc('hour', connection_time) AS hour_ts, kwh_delivered,
             greatest(0.0, (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0) AS stay,
             greatest(0.0, (epoch_us(disconnect_time) - epoch_us(coalesce(done_charging_time, disconnect_time))) / 3600000000.0) AS idle
      FROM k, q WHERE kwh_delivered < q.q AND station_id IS NOT NULL),
a AS (SELECT station_id, hour_ts, sum(kwh_delivered) AS total_kwh, count(*) AS n, avg(stay) AS s, avg(idle) AS i
      FROM c GROUP BY ALL),
g AS (SELECT station_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
      FROM a GROUP BY station_id)
SELECT g.station_id, g.hour_ts, coalesce(a.total_kwh, 0.0) AS total_kwh, coalesce(a.n, 0) AS n_sessions,
       coalesce(a.s, 0.0) AS avg_stay_hours, coalesce(a.i, 0.0) AS avg_idle_hours
FROM g LEFT JOIN a USING (station_id, hour_ts)
