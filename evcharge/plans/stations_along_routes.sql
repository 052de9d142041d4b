-- Box stations within 0.05 planar degrees of each trip's route (or straight line), with km from the start.
WITH e AS (
  SELECT trip_id, 'source' AS e, source AS text FROM trip_requests
  UNION ALL SELECT trip_id, 'destination', destination FROM trip_requests
), c AS (
  SELECT trip_id, e, text, string_split(text, ',') AS parts FROM e
), coord AS (
  SELECT trip_id, e, text,
         CASE WHEN len(parts) = 2
               AND regexp_full_match(regexp_replace(parts[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND regexp_full_match(regexp_replace(parts[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN true ELSE false END AS is_coord, parts
  FROM c
), place AS (
  SELECT coord.trip_id, coord.e, arg_min(struct_pack(lat := p.lat, lng := p.lng), p.priority) AS pt
  FROM coord JOIN place_names p ON contains(lower(coord.text), lower(p.name))
  WHERE NOT coord.is_coord GROUP BY ALL
), pts AS (
  SELECT coord.trip_id, coord.e,
         CASE WHEN coord.is_coord
              THEN struct_pack(lat := CAST(regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS DOUBLE),
                               lng := CAST(regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS DOUBLE))
              ELSE place.pt END AS pt
  FROM coord LEFT JOIN place USING (trip_id, e)
), w AS (
  SELECT trip_id, max(CASE WHEN e = 'source' THEN pt END) AS s, max(CASE WHEN e = 'destination' THEN pt END) AS d
  FROM pts GROUP BY trip_id
), resolved AS (
SELECT trip_id, s.lat AS source_lat, s.lng AS source_lng, d.lat AS dest_lat, d.lng AS dest_lng,
       CASE WHEN s.lat IS NOT NULL AND d.lat IS NOT NULL THEN 'ok' ELSE 'unresolved' END AS status
FROM w
), active AS (
  SELECT id, latitude, longitude FROM charge_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude <> 0 AND longitude <> 0 AND coalesce(is_active, true)
), ok AS (SELECT * FROM resolved WHERE status = 'ok'), box AS (
  SELECT ok.trip_id, a.id FROM ok JOIN active a
    ON a.latitude BETWEEN least(ok.source_lat, ok.dest_lat) - 0.5 AND greatest(ok.source_lat, ok.dest_lat) + 0.5
   AND a.longitude BETWEEN least(ok.source_lng, ok.dest_lng) - 0.5 AND greatest(ok.source_lng, ok.dest_lng) + 0.5
), first_route AS (
  SELECT trip_id, min(route_id) AS route_id FROM road_routes WHERE trip_id IS NOT NULL GROUP BY trip_id
), rt AS (
  SELECT r.trip_id, r.route_id, r.duration_s, CAST(json_extract(r.geometry, '$.coordinates') AS DOUBLE[][]) AS c
  FROM road_routes r JOIN first_route f USING (trip_id, route_id)
), route_pts AS (
  SELECT ok.trip_id,
         CASE WHEN rt.route_id IS NOT NULL THEN list_transform(rt.c, lambda q: [q[2], q[1]])
              ELSE [[ok.source_lat, ok.source_lng], [ok.dest_lat, ok.dest_lng]] END AS p
  FROM ok LEFT JOIN rt USING (trip_id)
), segs AS (
  SELECT trip_id, p[i + 1][1] AS ax, p[i + 1][2] AS ay, p[i + 2][1] AS bx, p[i + 2][2] AS by
  FROM (SELECT trip_id, p, unnest(range(0, len(p) - 1)) AS i FROM route_pts WHERE len(p) >= 2)
), near AS (
  SELECT DISTINCT b.trip_id, b.id
  FROM box b JOIN active a ON a.id = b.id JOIN segs s ON s.trip_id = b.trip_id
  WHERE sqrt(pow(a.latitude - (s.ax + (CASE WHEN (s.bx - s.ax) * (s.bx - s.ax) + (s.by - s.ay) * (s.by - s.ay) = 0 THEN 0.0
      ELSE greatest(0.0, least(1.0, ((a.latitude - s.ax) * (s.bx - s.ax) + (a.longitude - s.ay) * (s.by - s.ay))
      / ((s.bx - s.ax) * (s.bx - s.ax) + (s.by - s.ay) * (s.by - s.ay)))) END) * (s.bx - s.ax)), 2)
    + pow(a.longitude - (s.ay + (CASE WHEN (s.bx - s.ax) * (s.bx - s.ax) + (s.by - s.ay) * (s.by - s.ay) = 0 THEN 0.0
      ELSE greatest(0.0, least(1.0, ((a.latitude - s.ax) * (s.bx - s.ax) + (a.longitude - s.ay) * (s.by - s.ay))
      / ((s.bx - s.ax) * (s.bx - s.ax) + (s.by - s.ay) * (s.by - s.ay)))) END) * (s.by - s.ay)), 2)) <= 0.05
), along AS (
  SELECT n.trip_id, n.id,
         2 * 6371.0 * atan2(sqrt(greatest(0.0, least(1.0, pow(sin(radians(a.latitude - ok.source_lat) / 2), 2)
           + cos(radians(ok.source_lat)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - ok.source_lng) / 2), 2)))),
           sqrt(1 - greatest(0.0, least(1.0, pow(sin(radians(a.latitude - ok.source_lat) / 2), 2)
           + cos(radians(ok.source_lat)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - ok.source_lng) / 2), 2))))) AS dist_to_start_km
  FROM near n JOIN active a ON a.id = n.id JOIN ok ON ok.trip_id = n.trip_id
)
SELECT trip_id, id, dist_to_start_km FROM along
