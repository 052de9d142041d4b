-- Usable sessions (with a station) expanded to every UTC clock hour they touch.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), h AS (
  SELECT session_id, station_id,
         unnest(range(CAST(floor(epoch_us(connection_time) / 3600000000.0) AS BIGINT),
                      CAST(ceil(epoch_us(disconnect_time) / 3600000000.0) AS BIGINT))) AS eh
  FROM u
)
SELECT session_id, station_id, make_timestamptz(eh * 3600000000) AS slot_start,
       CAST(eh % 24 AS INTEGER) AS hour, CAST((eh // 24 + 3) % 7 AS INTEGER) AS weekday
FROM h
