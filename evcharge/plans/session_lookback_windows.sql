-- Each session with the [hour, day, weekday, stay minutes] of the ten sessions before it at its station.
WITH s AS (
  SELECT station_id, session_id, connection_time, disconnect_time, kwh_delivered FROM charge_sessions
  WHERE station_id IS NOT NULL AND connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered)
), f AS (
  SELECT *, [CAST(hour(connection_time) AS DOUBLE), CAST(day(connection_time) AS DOUBLE),
             CAST(isodow(connection_time) - 1 AS DOUBLE),
             (epoch_us(disconnect_time) - epoch_us(connection_time)) / 60000000.0] AS feat,
         row_number() OVER (PARTITION BY station_id ORDER BY connection_time, session_id, kwh_delivered, disconnect_time) - 1 AS position
  FROM s
), w AS (
  SELECT *, list(feat) OVER (PARTITION BY station_id ORDER BY position ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "window"
  FROM f
)
SELECT station_id, position, session_id, "window", kwh_delivered AS target FROM w WHERE position >= 10
