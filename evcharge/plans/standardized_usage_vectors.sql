-- Hourly arrival counts per station standardized per hour position across stations.
WITH u AS (
  SELECT station_id, hour(connection_time) AS h FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), st AS (SELECT DISTINCT station_id FROM u),
cnt AS (SELECT station_id, h, count(*) AS n FROM u GROUP BY ALL),
grid AS (SELECT st.station_id, r.h, CAST(coalesce(cnt.n, 0) AS DOUBLE) AS x
         FROM st CROSS JOIN range(24) r(h) LEFT JOIN cnt ON cnt.station_id = st.station_id AND cnt.h = r.h),
stats AS (SELECT h, avg(x) AS m, stddev_pop(x) AS s FROM grid GROUP BY h)
SELECT g.station_id, list(CASE WHEN s.s = 0 THEN 0.0 ELSE (g.x - s.m) / s.s END ORDER BY g.h) AS z
FROM grid g JOIN stats s USING (h) GROUP BY g.station_id
