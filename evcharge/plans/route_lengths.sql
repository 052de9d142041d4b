-- Polyline length in km (1 dp, half up) and drive minutes (unrounded km x 1.8, half up).
WITH r AS (SELECT route_id, CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][]) AS c FROM road_routes),
s AS (SELECT route_id, c, unnest(range(0, len(c) - 1)) AS i FROM r WHERE len(c) >= 2),
g AS (SELECT route_id, c[i + 1][2] AS la1, c[i + 1][1] AS ln1, c[i + 2][2] AS la2, c[i + 2][1] AS ln2 FROM s),
h AS (SELECT route_id,
             greatest(0.0, least(1.0, pow(sin(radians(la2 - la1) / 2), 2)
               + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(ln2 - ln1) / 2), 2))) AS a FROM g),
k AS (SELECT route_id, sum(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a))) AS km FROM h GROUP BY route_id)
SELECT route_id, round(km * 10.0) / 10.0 AS length_km, CAST(round(km * 1.8) AS BIGINT) AS drive_minutes FROM k
