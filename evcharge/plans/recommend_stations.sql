-- Top eight stations per app request by occupancy, free chargers, power and travel time within 50 km.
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
), st AS (
  SELECT s.id, s.latitude, s.longitude,
         CASE WHEN regexp_full_match(regexp_replace(replace(s.power_text, 'kW', ''), '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(replace(s.power_text, 'kW', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
              ELSE 22.0 END AS power_kw,
         l.occupancy_pct, greatest(0, l.total - l.active) AS available, l.active
  FROM charge_stations s JOIN live l USING (id)
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND NOT isnan(s.latitude) AND NOT isnan(s.longitude)
), pairs AS (
  SELECT r.request_id, st.*,
         greatest(0.0, least(1.0, pow(sin(radians(st.latitude - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(st.latitude)) * pow(sin(radians(st.longitude - r.lng) / 2), 2))) AS a
  FROM app_requests r CROSS JOIN st WHERE r.lat IS NOT NULL AND r.lng IS NOT NULL
), located AS (
  SELECT request_id, id, round_even(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) * 100.0, 0) / 100.0 AS distance,
         power_kw, occupancy_pct, available, active
  FROM pairs
), unlocated AS (
  SELECT r.request_id, st.id, CAST(NULL AS DOUBLE) AS distance, st.power_kw, st.occupancy_pct, st.available, st.active
  FROM app_requests r CROSS JOIN st WHERE r.lat IS NULL OR r.lng IS NULL
), cand AS (
  SELECT *, CASE WHEN distance IS NULL THEN 0.0 ELSE round_even(distance * 1.5 * 10.0, 0) / 10.0 END AS travel
  FROM (SELECT * FROM located WHERE distance <= 50.0 UNION ALL SELECT * FROM unlocated)
), scored AS (
  SELECT *, round_even((100.0 - 0.4 * occupancy_pct + 5.0 * available + least(power_kw / 10.0, 10.0) - 0.5 * travel) * 10.0, 0) / 10.0 AS score
  FROM cand
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM scored
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance, travel, power_kw, occupancy_pct,
       CAST(available AS INTEGER) AS available,
       CAST(CASE WHEN available > 0 THEN 0 ELSE 10 * active END AS INTEGER) AS wait_minutes,
       CASE WHEN occupancy_pct < 40 THEN 'Low' WHEN occupancy_pct < 70 THEN 'Moderate' ELSE 'Busy' END AS level, score
FROM ranked WHERE rank <= 8
