WITH feed AS (
  SELECT session_id, station_id, connection_time AS since, expected_end AS until FROM session_feed
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST,
    expected_end DESC NULLS LAST, connection_time DESC NULLS LAST, station_id DESC NULLS LAST) = 1
), initial AS (
  SELECT station_id, session_id, max(disconnect_time) AS until FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time <= TIMESTAMPTZ '2024-12-18 00:00:00+00' AND disconnect_time > TIMESTAMPTZ '2024-12-18 00:00:00+00'
  GROUP BY ALL
), stays AS (
  SELECT station_id, since, until FROM feed
  UNION ALL
  SELECT station_id, TIMESTAMPTZ '2024-12-18 00:00:00+00', until FROM initial WHERE session_id NOT IN (SELECT session_id FROM feed)
), stations AS (
  SELECT station_id FROM session_feed WHERE station_id IS NOT NULL UNION SELECT station_id FROM initial
), usable AS (
  SELECT station_id, connection_time FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL AND kwh_delivered > 0 AND NOT isnan(kwh_delivered)
), capacity AS (
  SELECT station_id, least(10, greatest(2, floor(count(*) / (SELECT greatest(1, count(DISTINCT date_trunc('day', connection_time))) FROM usable)))) AS total
  FROM usable WHERE station_id IS NOT NULL GROUP BY station_id
), grid AS (
  SELECT s.station_id, hour_ts, coalesce(total, 2)::INT AS total
  FROM stations s CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2024-12-18 00:00:00+00', TIMESTAMPTZ '2024-12-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour_ts)
  LEFT JOIN capacity USING (station_id)
), counted AS (
  SELECT g.station_id, g.hour_ts, g.total, count(t.station_id) AS active
  FROM grid g LEFT JOIN stays t ON g.station_id = t.station_id AND t.since <= g.hour_ts AND g.hour_ts < t.until
  GROUP BY ALL
), rated AS (
  SELECT *, least(100, floor(active / total * 100))::INT AS pct FROM counted
)
SELECT station_id, hour_ts, total, active, greatest(0, total - active) AS available, pct AS occupancy_pct,
  CASE WHEN pct < 40 THEN 'Low' WHEN pct < 70 THEN 'Moderate' ELSE 'Busy' END AS level
FROM rated
