-- Sessions with both times, done time filled, unclipped durations and mean power.
SELECT session_id, station_id, connection_time, disconnect_time,
       coalesce(done_charging_time, disconnect_time) AS done_time, kwh_delivered,
       (epoch_us(disconnect_time) - epoch_us(connection_time)) / 3600000000.0 AS stay_hours,
       (epoch_us(coalesce(done_charging_time, disconnect_time)) - epoch_us(connection_time)) / 3600000000.0 AS charging_hours,
       CASE WHEN kwh_delivered IS NULL OR isnan(kwh_delivered) THEN NULL
            ELSE kwh_delivered / greatest((epoch_us(coalesce(done_charging_time, disconnect_time)) - epoch_us(connection_time)) / 3600000000.0, 0.01)
       END AS avg_power_kw
FROM charge_sessions
WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
