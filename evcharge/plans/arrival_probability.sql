-- Chance of an arrival within ten seconds per station and hour of week, profile mean as hourly rate.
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
), st AS (SELECT DISTINCT station_id FROM u WHERE station_id IS NOT NULL),
cells AS (SELECT station_id, CAST(c % 24 AS INTEGER) AS hour, CAST(c // 24 AS INTEGER) AS weekday
          FROM st CROSS JOIN range(168) r(c))
SELECT c.station_id, c.hour, c.weekday, coalesce(p.avg_sessions, 1.0) AS rate,
       1.0 - exp(-coalesce(p.avg_sessions, 1.0) * 10.0 / 3600.0) AS arrival_probability
FROM cells c LEFT JOIN prof p USING (station_id, hour, weekday)
