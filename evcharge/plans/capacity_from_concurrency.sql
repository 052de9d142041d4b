WITH rows AS (
  SELECT station_id, session_id, connection_time AS since, disconnect_time AS until FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
), load AS (
  SELECT a.station_id, a.since AS began, count(DISTINCT b.session_id) AS n
  FROM (SELECT DISTINCT station_id, since FROM rows WHERE until > since) a
  JOIN rows b ON a.station_id = b.station_id AND b.since <= a.since AND a.since < b.until
  GROUP BY ALL
), peaks AS (
  SELECT station_id, max(n) AS n, arg_min(began, row(-n, began)) AS began FROM load GROUP BY station_id
)
SELECT s.station_id, coalesce(n, 0) AS peak_sessions, began AS peak_time, greatest(2, coalesce(n, 0))::INT AS capacity
FROM (SELECT DISTINCT station_id FROM rows) s LEFT JOIN peaks USING (station_id)
