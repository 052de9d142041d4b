-- Occupancy of every station at 2024-01-15 12:00 UTC from usable sessions and live capacity.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), d AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM u
), cap AS (
  SELECT station_id, CAST(least(greatest(2, floor(count(*) / max(d.days))), 10) AS INTEGER) AS total
  FROM u, d WHERE station_id IS NOT NULL GROUP BY station_id
), act AS (
  SELECT station_id, count(*) AS active, min(disconnect_time) AS first_free FROM u
  WHERE station_id IS NOT NULL AND connection_time <= TIMESTAMPTZ '2024-01-15 12:00:00+00'
    AND TIMESTAMPTZ '2024-01-15 12:00:00+00' < disconnect_time
  GROUP BY station_id
), s AS (
  SELECT c.station_id, c.total, coalesce(a.active, 0) AS active,
         greatest(c.total - coalesce(a.active, 0), 0) AS available,
         CAST(least(100, floor(coalesce(a.active, 0) / c.total * 100.0)) AS INTEGER) AS occupancy_pct,
         a.first_free
  FROM cap c LEFT JOIN act a USING (station_id)
)
SELECT station_id, total, active, available, occupancy_pct,
       CASE WHEN occupancy_pct < 40 THEN 'Low' WHEN occupancy_pct < 70 THEN 'Moderate' ELSE 'Busy' END AS level,
       CASE WHEN available > 0 THEN 0
            ELSE CAST(floor((epoch_us(first_free) - epoch_us(TIMESTAMPTZ '2024-01-15 12:00:00+00')) / 60000000.0) AS BIGINT)
       END AS wait_minutes
FROM s
