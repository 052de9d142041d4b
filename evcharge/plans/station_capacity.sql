-- Estimated chargers per station from usable sessions per distinct connection date.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), d AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM u
)
SELECT station_id, count(*) AS sessions,
       CAST(greatest(2, floor(count(*) / max(d.days))) AS INTEGER) AS capacity,
       CAST(least(greatest(2, floor(count(*) / max(d.days))), 10) AS INTEGER) AS live_capacity
FROM u, d
WHERE station_id IS NOT NULL
GROUP BY station_id
