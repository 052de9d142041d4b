-- Distinct station ids of sessions with both times.
SELECT DISTINCT station_id FROM charge_sessions
WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL AND station_id IS NOT NULL
