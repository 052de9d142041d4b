-- Road route and drive time per resolved trip, or a straight line at 2.5 minutes per km.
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
), ok AS (SELECT * FROM resolved WHERE status = 'ok'),
first_route AS (SELECT trip_id, min(route_id) AS route_id FROM road_routes WHERE trip_id IS NOT NULL GROUP BY trip_id),
rt AS (SELECT r.trip_id, r.route_id, r.duration_s, CAST(json_extract(r.geometry, '$.coordinates') AS DOUBLE[][]) AS c
       FROM road_routes r JOIN first_route f USING (trip_id, route_id)),
h AS (SELECT ok.*, rt.route_id, rt.duration_s, rt.c,
             greatest(0.0, least(1.0, pow(sin(radians(dest_lat - source_lat) / 2), 2)
               + cos(radians(source_lat)) * cos(radians(dest_lat)) * pow(sin(radians(dest_lng - source_lng) / 2), 2))) AS a
      FROM ok LEFT JOIN rt USING (trip_id))
SELECT trip_id, CASE WHEN route_id IS NOT NULL THEN 'road' ELSE 'straight_line' END AS route_source, route_id,
       CAST(CASE WHEN route_id IS NOT NULL THEN len(c) ELSE 2 END AS INTEGER) AS n_points,
       CASE WHEN route_id IS NOT NULL THEN round_even(duration_s / 60.0 * 10.0, 0) / 10.0
            ELSE round_even(2.5 * (2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a))) * 100.0, 0) / 100.0 END AS drive_minutes
FROM h
