-- Stations within each request's radius ranked by travel minutes (1 per km) plus a 15-minute wait.
WITH r AS (SELECT request_id, lat, lng, coalesce(radius_km, 10.0) AS radius FROM app_requests
           WHERE lat IS NOT NULL AND lng IS NOT NULL),
s AS (SELECT id, latitude, longitude FROM charge_stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (SELECT r.request_id, s.id, r.radius,
             greatest(0.0, least(1.0, pow(sin(radians(s.latitude - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.lng) / 2), 2))) AS a
      FROM r CROSS JOIN s),
d AS (SELECT request_id, id, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS km, radius FROM p)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY km + 15.0, id) AS INTEGER) AS rank,
       id, km AS travel_minutes, 15.0 AS predicted_wait, km + 15.0 AS total_delay, 100.0 - (km + 15.0) AS score
FROM d WHERE km <= radius
