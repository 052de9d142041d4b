-- Six-hour outlook from 2024-01-15 12:00 UTC (a Monday): profile value per hour or the target-hour expectation.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), w AS (
  SELECT greatest(1.0, floor((epoch_us(max(connection_time)) - epoch_us(min(connection_time))) / 86400000000.0) / 7.0) AS weeks
  FROM u
), h AS (
  SELECT station_id,
         unnest(range(CAST(floor(epoch_us(connection_time) / 3600000000.0) AS BIGINT),
                      CAST(ceil(epoch_us(disconnect_time) / 3600000000.0) AS BIGINT))) AS eh
  FROM u WHERE station_id IS NOT NULL
), prof AS (
  SELECT station_id, CAST(eh % 24 AS INTEGER) AS hour, CAST((eh // 24 + 3) % 7 AS INTEGER) AS weekday,
         round_even(count(*) / max(w.weeks) * 100.0, 0) / 100.0 AS avg_sessions
  FROM h, w GROUP BY ALL
), d AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM u
), cap AS (
  SELECT station_id, CAST(greatest(2, floor(count(*) / max(d.days))) AS INTEGER) AS capacity
  FROM u, d WHERE station_id IS NOT NULL GROUP BY station_id
), wm AS (
  SELECT station_id, weekday, avg(avg_sessions) AS m FROM prof GROUP BY ALL
), base AS (
  SELECT c.station_id, c.capacity, coalesce(p.avg_sessions, wm.m, 1.0) AS expected
  FROM cap c
  LEFT JOIN prof p ON p.station_id = c.station_id AND p.hour = 12 AND p.weekday = 0
  LEFT JOIN wm ON wm.station_id = c.station_id AND wm.weekday = 0
)
SELECT b.station_id, CAST(r.k AS INTEGER) AS "offset",
       TIMESTAMPTZ '2024-01-15 12:00:00+00' + to_hours(r.k) AS slot_time,
       coalesce(p.avg_sessions, b.expected) AS value,
       CAST(floor(least(100.0, coalesce(p.avg_sessions, b.expected) / b.capacity * 100.0)) AS INTEGER) AS pct
FROM base b CROSS JOIN range(6) r(k)
LEFT JOIN prof p ON p.station_id = b.station_id AND p.hour = 12 + r.k AND p.weekday = 0
