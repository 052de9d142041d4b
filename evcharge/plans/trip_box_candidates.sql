-- Active stations inside each resolved trip's endpoint box padded by half a degree.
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
)
SELECT trip_id, id FROM box
