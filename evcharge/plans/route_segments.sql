-- Consecutive point pairs of every routing answer, swapped to (lat, lng).
WITH r AS (SELECT route_id, CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][]) AS c FROM road_routes),
s AS (SELECT route_id, c, unnest(range(0, len(c) - 1)) AS i FROM r WHERE len(c) >= 2)
SELECT route_id, CAST(i AS INTEGER) AS seq, c[i + 1][2] AS lat1, c[i + 1][1] AS lng1, c[i + 2][2] AS lat2, c[i + 2][1] AS lng2
FROM s
