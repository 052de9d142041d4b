-- Stations within 10 km of each located request, nearest first, with stand-in availability.
WITH s AS (
  SELECT id, latitude, longitude, connector_type,
         CASE WHEN station_name IS NULL OR station_name = '' THEN 'Station-' || id ELSE station_name END AS name
  FROM charge_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), h AS (
  SELECT *, CAST('0x' || md5(name) AS UHUGEINT) AS hv FROM s
), ph AS (
  SELECT *, CAST(hv % 7 + 2 AS INTEGER) AS total, CAST(hv % (hv % 7 + 3) AS INTEGER) AS active FROM h
), p AS (
  SELECT r.request_id, ph.*,
         greatest(0.0, least(1.0, pow(sin(radians(ph.latitude - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(ph.latitude)) * pow(sin(radians(ph.longitude - r.lng) / 2), 2))) AS a
  FROM app_requests r CROSS JOIN ph WHERE r.lat IS NOT NULL AND r.lng IS NOT NULL
), d AS (
  SELECT *, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM p
), w AS (
  SELECT *, round_even(km * 100.0, 0) / 100.0 AS distance FROM d WHERE km <= 10.0
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS INTEGER) AS rank,
       id, name, distance, total, active, CAST(total - active AS INTEGER) AS available,
       CASE WHEN total - active > 0 THEN 'Available' ELSE 'Occupied' END AS status,
       CASE WHEN connector_type IS NULL OR regexp_replace(connector_type, '^\s+|\s+$', '', 'g') = '' THEN 'CCS (DC Fast)'
            ELSE connector_type END AS charger_type,
       CAST(CASE WHEN total - active = 0 THEN 15 * active ELSE 0 END AS INTEGER) AS wait_minutes
FROM w
