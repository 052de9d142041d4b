-- Headline figures over sessions with both times.
WITH s AS (SELECT * FROM charge_sessions WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL),
p AS (SELECT max(n) AS peak FROM (SELECT count(*) AS n FROM s GROUP BY date_trunc('hour', connection_time)))
SELECT count(DISTINCT station_id) AS total_stations,
       round_even(avg((epoch_us(disconnect_time) - epoch_us(connection_time)) / 60000000.0) * 10.0, 0) / 10.0 AS avg_stay_minutes,
       round_even(coalesce(sum(CASE WHEN isnan(kwh_delivered) THEN NULL ELSE kwh_delivered END), 0.0) / 1000.0 * 100.0, 0) / 100.0 AS total_mwh,
       max(p.peak) AS peak_hourly_arrivals
FROM s, p
