-- Directory stations with measured occupancy (linked at 2024-01-15 12:00 UTC) or name-hash stand-ins.
WITH u AS (
  SELECT * FROM charge_sessions
  WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
    AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0
), d AS (
  SELECT greatest(count(DISTINCT CAST(connection_time AS DATE)), 1) AS days FROM u
), cap AS (
  SELECT station_id, CAST(least(greatest(2, floor(count(*) / max(d.days))), 10) AS INTEGER) AS total
  FROM u, d WHERE station_id IS NOT NULL GROUP BY station_id
), act AS (
  SELECT station_id, count(*) AS active FROM u
  WHERE station_id IS NOT NULL AND connection_time <= TIMESTAMPTZ '2024-01-15 12:00:00+00'
    AND TIMESTAMPTZ '2024-01-15 12:00:00+00' < disconnect_time
  GROUP BY station_id
), snap AS (
  SELECT c.station_id, c.total,
         CAST(least(100, floor(coalesce(a.active, 0) / c.total * 100.0)) AS INTEGER) AS occupancy_pct
  FROM cap c LEFT JOIN act a USING (station_id)
), own AS (
  SELECT id, CAST('0x' || md5(CASE WHEN regexp_replace(station_name, '^\s+|\s+$', '', 'g') IS NULL
                                    OR regexp_replace(station_name, '^\s+|\s+$', '', 'g') = '' THEN 'Station-' || id
                                  ELSE regexp_replace(station_name, '^\s+|\s+$', '', 'g') END) AS UHUGEINT) AS h,
         nullif(regexp_replace(station_id, '^\s+|\s+$', '', 'g'), '') AS link
  FROM charge_stations
), own2 AS (
  SELECT id, link, CAST(h % 7 + 2 AS INTEGER) AS own_total, CAST(h % (h % 7 + 3) AS INTEGER) AS own_active FROM own
), live AS (
  SELECT o.id,
         CASE WHEN s.occupancy_pct IS NOT NULL THEN greatest(o.own_total, s.total) ELSE o.own_total END AS total,
         CASE WHEN s.occupancy_pct IS NOT NULL
              THEN CAST(round_even(s.occupancy_pct / 100.0 * greatest(o.own_total, s.total), 0) AS INTEGER)
              ELSE o.own_active END AS active,
         CASE WHEN s.occupancy_pct IS NOT NULL THEN s.occupancy_pct
              ELSE CAST(round_even(o.own_active / o.own_total * 100.0, 0) AS INTEGER) END AS occupancy_pct,
         s.occupancy_pct IS NULL AS is_placeholder
  FROM own2 o LEFT JOIN snap s ON s.station_id = o.link
)
SELECT id, CAST(total AS INTEGER) AS total, CAST(active AS INTEGER) AS active,
       CAST(greatest(0, total - active) AS INTEGER) AS available, CAST(occupancy_pct AS INTEGER) AS occupancy_pct,
       is_placeholder
FROM live
