-- Slots per (station, hour, weekday) divided by the number of weeks of data, 2 dp half-to-even.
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
)
SELECT station_id, CAST(eh % 24 AS INTEGER) AS hour, CAST((eh // 24 + 3) % 7 AS INTEGER) AS weekday,
       count(*) AS total_slots, round_even(count(*) / max(w.weeks) * 100.0, 0) / 100.0 AS avg_sessions
FROM h, w
GROUP BY ALL
