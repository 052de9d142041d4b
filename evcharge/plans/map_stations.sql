-- Active stations with usable non-zero coordinates for the map.
SELECT id,
       CASE WHEN regexp_replace(station_name, '^\s+|\s+$', '', 'g') IS NULL
              OR regexp_replace(station_name, '^\s+|\s+$', '', 'g') = '' THEN 'Station-' || id
            ELSE regexp_replace(station_name, '^\s+|\s+$', '', 'g') END AS name,
       latitude, longitude,
       coalesce(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
       coalesce(regexp_replace(operator, '^\s+|\s+$', '', 'g'), '') AS operator,
       '' AS power, 'Available' AS status
FROM charge_stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude <> 0 AND longitude <> 0 AND coalesce(is_active, true)
