-- Arrival counts by UTC hour of connection per station, as a 24-element list.
WITH u AS (
  SELECT station_id, hour(connection_time) AS h FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), st AS (SELECT DISTINCT station_id FROM u),
cnt AS (SELECT station_id, h, count(*) AS n FROM u GROUP BY ALL)
SELECT st.station_id, list(coalesce(cnt.n, 0) ORDER BY r.h) AS arrivals, sum(coalesce(cnt.n, 0)) AS total
FROM st CROSS JOIN range(24) r(h) LEFT JOIN cnt ON cnt.station_id = st.station_id AND cnt.h = r.h
GROUP BY st.station_id
