-- Each trip's 20 stops ranked by predicted wait or distance, with next-hour (13:00 UTC) congestion.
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
), v AS (
  SELECT *, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS b, regexp_replace(model, '^\s+|\s+$', '', 'g') AS m,
         row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                         regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_models
), base AS (SELECT b AS brand, m AS model, range_km FROM v WHERE rn = 1),
o AS (
  SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, regexp_replace(model, '^\s+|\s+$', '', 'g') AS model,
         range_km, row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                      regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_overlay
), cat AS (
  SELECT coalesce(base.brand, o.brand) AS brand, coalesce(base.model, o.model) AS model,
         coalesce(o.range_km, base.range_km) AS range_km
  FROM base FULL OUTER JOIN (SELECT * FROM o WHERE rn = 1) o ON base.brand = o.brand AND base.model = o.model
), t AS (
  SELECT trip_id, vehicle_range_km, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
         regexp_replace(model, '^\s+|\s+$', '', 'g') AS model FROM trip_requests
), ranges AS (
SELECT t.trip_id, coalesce(CAST(cat.range_km AS DOUBLE), t.vehicle_range_km, 400.0) AS range_km,
       CASE WHEN cat.range_km IS NOT NULL THEN 'catalogue' WHEN t.vehicle_range_km IS NOT NULL THEN 'request'
            ELSE 'default' END AS source
FROM t LEFT JOIN cat ON cat.brand = t.brand AND cat.model = t.model
), stops AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY dist_to_start_km, id) AS rn FROM along
), reach AS (
  SELECT s.trip_id, s.id, s.dist_to_start_km,
         round_even(s.dist_to_start_km * 10.0, 0) / 10.0 AS km_to_station,
         round_even(least(greatest(coalesce(t.battery_pct, 80.0), 0.0), 100.0) / 100.0 * greatest(r.range_km, 1.0) * 10.0, 0) / 10.0 AS reachable_km
  FROM stops s JOIN trip_requests t USING (trip_id) JOIN ranges r USING (trip_id) WHERE s.rn <= 20
), pu AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), pw AS (
  SELECT greatest(1.0, floor((epoch_us(max(connection_time)) - epoch_us(min(connection_time))) / 86400000000.0) / 7.0) AS weeks
  FROM pu
), ph AS (
  SELECT station_id,
         unnest(range(CAST(floor(epoch_us(connection_time) / 3600000000.0) AS BIGINT),
                      CAST(ceil(epoch_us(disconnect_time) / 3600000000.0) AS BIGINT))) AS eh
  FROM pu WHERE station_id IS NOT NULL
), pprof AS (
  SELECT station_id, CAST(eh % 24 AS INTEGER) AS hour, CAST((eh // 24 + 3) % 7 AS INTEGER) AS weekday,
         round_even(count(*) / max(pw.weeks) * 100.0, 0) / 100.0 AS avg_sessions
  FROM ph, pw GROUP BY ALL
), pd AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM pu
), pcap AS (
  SELECT station_id, CAST(greatest(2, floor(count(*) / max(pd.days))) AS INTEGER) AS capacity
  FROM pu, pd WHERE station_id IS NOT NULL GROUP BY station_id
), pwm AS (
  SELECT station_id, weekday, avg(avg_sessions) AS m FROM pprof GROUP BY ALL
), pbase AS (
  SELECT c.station_id, c.capacity, TIMESTAMPTZ '2024-01-15 13:00:00+00' AS target_time,
         coalesce(p.avg_sessions, pwm.m, 1.0) AS expected
  FROM pcap c
  LEFT JOIN pprof p ON p.station_id = c.station_id AND p.hour = 13 AND p.weekday = 0
  LEFT JOIN pwm ON pwm.station_id = c.station_id AND pwm.weekday = 0
), poutl AS (
  SELECT b.station_id,
         list(CAST(floor(least(100.0, coalesce(p.avg_sessions, b.expected) / b.capacity * 100.0)) AS INTEGER)
              ORDER BY r.k) AS outlook
  FROM pbase b CROSS JOIN range(6) r(k)
  LEFT JOIN pprof p ON p.station_id = b.station_id AND p.hour = 13 + r.k AND p.weekday = 0
  GROUP BY b.station_id
), ppred AS (
  SELECT station_id, target_time, expected, capacity,
         CAST(least(round_even(expected, 0), capacity) AS INTEGER) AS occupied
  FROM pbase
), predictions AS (
SELECT p.station_id, p.target_time, p.expected AS expected_sessions, p.capacity, p.occupied,
       p.capacity - p.occupied AS available,
       CAST(floor(p.occupied / p.capacity * 100.0) AS INTEGER) AS congestion_pct,
       CASE WHEN floor(p.occupied / p.capacity * 100.0) < 40 THEN 'Low'
            WHEN floor(p.occupied / p.capacity * 100.0) < 70 THEN 'Moderate' ELSE 'Busy' END AS level,
       CASE WHEN p.capacity - p.occupied > 0 THEN 0 ELSE 12 * p.occupied END AS wait_minutes,
       o.outlook
FROM ppred p JOIN poutl o USING (station_id)
), j AS (
  SELECT r.trip_id, r.id, r.dist_to_start_km, p.congestion_pct, p.wait_minutes, p.level,
         CASE WHEN coalesce(t.optimize_for_wait, false) THEN 'wait_time' ELSE 'distance' END AS sort_mode
  FROM reach r
  JOIN charge_stations cs ON cs.id = r.id
  JOIN trip_requests t ON t.trip_id = r.trip_id
  LEFT JOIN predictions p ON p.station_id = regexp_replace(cs.station_id, '^\s+|\s+$', '', 'g')
), k AS (
  SELECT trip_id, id, dist_to_start_km, sort_mode,
         CASE WHEN level IS NOT NULL THEN congestion_pct ELSE 50 END AS congestion_pct,
         CASE WHEN level IS NOT NULL THEN wait_minutes ELSE 0 END AS wait_minutes,
         coalesce(level, 'Moderate') AS level
  FROM j
)
SELECT trip_id,
       CAST(row_number() OVER (PARTITION BY trip_id ORDER BY CASE WHEN sort_mode = 'wait_time' THEN wait_minutes ELSE 0 END,
                               dist_to_start_km, id) AS INTEGER) AS rank,
       id, CAST(congestion_pct AS INTEGER) AS congestion_pct, CAST(wait_minutes AS INTEGER) AS wait_minutes, level,
       round_even((100.0 - 0.5 * least(dist_to_start_km, 100.0) - 0.5 * least(wait_minutes, 60)) * 10.0, 0) / 10.0 AS optimization_score,
       sort_mode
FROM k
