WITH stays AS (
  SELECT station_id, session_id, epoch_us(connection_time) // 3600000000 AS since,
    (epoch_us(disconnect_time) + 3599999999) // 3600000000 AS until
  FROM charge_sessions WHERE station_id IS NOT NULL AND disconnect_time > connection_time
), watched AS (
  SELECT station_id, unnest(range(min(since), (SELECT max(since) + 1 FROM stays))) AS hour FROM stays GROUP BY station_id
), arrivals AS (
  SELECT station_id, since AS hour, count(DISTINCT session_id) AS n FROM stays GROUP BY ALL
), touched AS (
  SELECT DISTINCT station_id, unnest(range(since, until)) AS hour FROM stays
), rated AS (
  SELECT w.station_id, w.hour, avg(coalesce(a.n, 0)) OVER (PARTITION BY w.station_id, w.hour % 168) AS rate, t.hour IS NULL AS quiet
  FROM watched w LEFT JOIN arrivals a USING (station_id, hour) LEFT JOIN touched t USING (station_id, hour)
), runs AS (
  SELECT *, hour - row_number() OVER (PARTITION BY station_id ORDER BY hour) AS run FROM rated WHERE quiet
), spells AS (
  SELECT station_id, min(hour) AS first, max(hour) AS last, sum(rate) AS expected FROM runs GROUP BY station_id, run
)
SELECT station_id, make_timestamptz(first * 3600000000) AS start_hour, make_timestamptz((last + 1) * 3600000000) AS end_hour,
  expected AS expected_arrivals, exp(-expected) AS chance, last = (SELECT max(since) FROM stays) AS ongoing
FROM spells WHERE exp(-expected) < 0.001
