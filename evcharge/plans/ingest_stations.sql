-- Directory stations with usable non-zero coordinates and display defaults.
WITH s AS (
  SELECT *, regexp_replace(station_name, '^\s+|\s+$', '', 'g') AS n,
         regexp_replace(replace(power_text, 'kW', ''), '^\s+|\s+$', '', 'g') AS p
  FROM charge_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude <> 0 AND longitude <> 0
)
SELECT id,
       CASE WHEN n IS NULL OR n = '' THEN 'Station-' || id ELSE n END AS station_name,
       coalesce(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
       coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
       coalesce(regexp_replace(operator, '^\s+|\s+$', '', 'g'), '') AS operator,
       latitude, longitude,
       coalesce(nullif(regexp_replace(charger_type, '^\s+|\s+$', '', 'g'), ''), 'AC') AS charger_type,
       coalesce(nullif(regexp_replace(connector_type, '^\s+|\s+$', '', 'g'), ''), 'CCS (DC Fast)') AS connector_type,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p AS DOUBLE)
            ELSE 22.0 END AS power_kw,
       coalesce(is_active, true) AS is_active,
       nullif(regexp_replace(station_id, '^\s+|\s+$', '', 'g'), '') AS station_id
FROM s
