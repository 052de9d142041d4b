-- Best eight of the 24 nearest stations per request by drive time, occupancy and free chargers.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), d AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM u
), cap AS (
  SELECT station_id, CAST(least(greatest(2, floor(count(*) / max(d.days))), 10) AS INTEGER) AS total
  FROM u, d WHERE station_id IS NOT NULL GROUP BY station_id
), act AS (
  SELECT station_id, count(*) AS active FROM u
  WHERE station_id IS NOT NULL AND connection_time <= TIMESTAMPTZ '2024-01-15 12:00:00+00'
    AND TIMESTAMPTZ '2024-01-15 12:00:00+00' < disconnect_time
  GROUP BY station_id
), snap AS (
  SELECT c.station_id, c.total,
         CAST(least(100, floor(coalesce(a.active, 0) / c.total * 100.0)) AS INTEGER) AS occupancy_pct
  FROM cap c LEFT JOIN act a USING (station_id)
), r AS (
  SELECT request_id, lat, lng, coalesce(radius_km, 10.0) AS radius FROM app_requests WHERE lat IS NOT NULL AND lng IS NOT NULL
), s AS (
  SELECT id, latitude, longitude, charger_type, nullif(regexp_replace(station_id, '^\s+|\s+$', '', 'g'), '') AS link
  FROM charge_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), p AS (
  SELECT r.request_id, s.*, r.radius,
         greatest(0.0, least(1.0, pow(sin(radians(s.latitude - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.lng) / 2), 2))) AS a
  FROM r CROSS JOIN s
), near AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY km, id) AS rn
  FROM (SELECT *, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM p) WHERE km <= radius
), fr AS (
  SELECT request_id, station_ref AS id, min(route_id) AS route_id FROM road_routes
  WHERE request_id IS NOT NULL AND station_ref IS NOT NULL GROUP BY ALL
), rt AS (
  SELECT fr.request_id, fr.id, fr.route_id, rr.duration_s FROM fr JOIN road_routes rr ON rr.route_id = fr.route_id
), c AS (
  SELECT n.request_id, n.id, round_even(n.km * 100.0, 0) / 100.0 AS distance, rt.duration_s,
         CASE WHEN rt.duration_s IS NOT NULL THEN rt.route_id END AS route_id,
         CASE WHEN coalesce(upper(n.charger_type) LIKE '%DC%', false) THEN 4 ELSE 2 END AS own,
         sn.occupancy_pct AS snap_pct, sn.total AS snap_total
  FROM near n LEFT JOIN rt ON rt.request_id = n.request_id AND rt.id = n.id
  LEFT JOIN snap sn ON sn.station_id = n.link
  WHERE n.rn <= 24
), v AS (
  SELECT *, CASE WHEN duration_s IS NOT NULL THEN round_even(duration_s / 60.0 * 10.0, 0) / 10.0 ELSE 2.5 * distance END AS drive_minutes,
         CASE WHEN snap_pct IS NOT NULL THEN snap_pct ELSE 35 END AS pct,
         CASE WHEN snap_pct IS NOT NULL THEN greatest(own, snap_total) ELSE own END AS total
  FROM c
), w AS (
  SELECT *, CAST(round_even(pct / 100.0 * total, 0) AS INTEGER) AS active FROM v
), x AS (
  SELECT *, greatest(total - active, 0) AS available,
         round_even((100.0 - 1.5 * drive_minutes - 0.4 * pct + 3.0 * greatest(total - active, 0)) * 10.0, 0) / 10.0 AS score
  FROM w
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, distance, id) AS rank FROM x
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance, drive_minutes, CAST(total AS INTEGER) AS total,
       CAST(available AS INTEGER) AS available, CAST(pct AS INTEGER) AS congestion_pct,
       CAST(CASE WHEN available > 0 THEN 0 ELSE 10 * active END AS INTEGER) AS wait_minutes, score, route_id
FROM ranked WHERE rank <= 8
