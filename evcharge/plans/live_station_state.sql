-- Station occupancy at the latest event time from each session's latest event (greatest time, then id).
WITH f AS (SELECT DISTINCT * FROM session_feed),
e AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time DESC, event_id DESC) AS rn FROM f
), now AS (SELECT max(event_time) AS t FROM session_feed),
u AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), d AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM u
), cap AS (
  SELECT station_id, CAST(least(greatest(2, floor(count(*) / max(d.days))), 10) AS INTEGER) AS live_capacity
  FROM u, d WHERE station_id IS NOT NULL GROUP BY station_id
), st AS (SELECT DISTINCT station_id FROM session_feed),
act AS (
  SELECT e.station_id, count(*) AS active, min(e.expected_end) AS first_free
  FROM e, now WHERE e.rn = 1 AND e.event_type <> 'end' AND e.connection_time <= now.t AND now.t < e.expected_end
  GROUP BY e.station_id
), s AS (
  SELECT st.station_id, coalesce(cap.live_capacity, 2) AS total, coalesce(act.active, 0) AS active, act.first_free
  FROM st LEFT JOIN cap USING (station_id) LEFT JOIN act USING (station_id)
), o AS (
  SELECT *, greatest(0, total - active) AS available,
         CAST(least(100, floor(active / total * 100.0)) AS INTEGER) AS occupancy_pct FROM s
)
SELECT station_id, CAST(total AS INTEGER) AS total, CAST(active AS BIGINT) AS active, CAST(available AS BIGINT) AS available,
       occupancy_pct,
       CASE WHEN occupancy_pct < 40 THEN 'Low' WHEN occupancy_pct < 70 THEN 'Moderate' ELSE 'Busy' END AS level,
       CAST(CASE WHEN available > 0 THEN 0
                 ELSE floor((epoch_us(first_free) - epoch_us(now.t)) / 60000000.0) END AS BIGINT) AS wait_minutes
FROM o, now
