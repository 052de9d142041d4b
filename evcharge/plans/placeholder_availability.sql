-- Stand-in charger counts from the MD5 of the stored station name read as a 128-bit integer.
WITH s AS (
  SELECT id, CASE WHEN station_name IS NULL OR station_name = '' THEN 'Station-' || id ELSE station_name END AS name
  FROM charge_stations
), h AS (SELECT id, name, CAST('0x' || md5(name) AS UHUGEINT) AS h FROM s)
SELECT id, name, CAST(h % 7 + 2 AS INTEGER) AS total, CAST(h % (h % 7 + 3) AS INTEGER) AS active,
       CAST(h % 7 + 2 - h % (h % 7 + 3) AS INTEGER) AS available, true AS is_placeholder
FROM h
