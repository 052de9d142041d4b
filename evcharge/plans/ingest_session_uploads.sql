-- Landed lines ingest keeps (connection and positive kWh), with their UTC connection date.
WITH s AS (
  SELECT file_name, line_no,
         regexp_replace(session_id, '^\s+|\s+$', '', 'g') AS session_id,
         regexp_replace(site_id, '^\s+|\s+$', '', 'g') AS site_id,
         regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id,
         regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS station_id,
         regexp_replace(connection_time, '^\s+|\s+$', '', 'g') AS connection_time,
         regexp_replace(disconnect_time, '^\s+|\s+$', '', 'g') AS disconnect_time,
         regexp_replace(done_charging_time, '^\s+|\s+$', '', 'g') AS done_charging_time,
         regexp_replace(kwh_delivered, '^\s+|\s+$', '', 'g') AS kwh_delivered,
         regexp_replace(user_inputs, '^\s+|\s+$', '', 'g') AS user_inputs
  FROM session_uploads
), n AS (
  SELECT file_name, line_no,
         CASE WHEN session_id = '' OR lower(session_id) IN ('nan', 'nat') THEN NULL ELSE session_id END AS session_id,
         CASE WHEN site_id = '' OR lower(site_id) IN ('nan', 'nat') THEN NULL ELSE site_id END AS site_id,
         CASE WHEN user_id = '' OR lower(user_id) IN ('nan', 'nat') THEN NULL ELSE user_id END AS user_id,
         CASE WHEN station_id = '' OR lower(station_id) IN ('nan', 'nat') THEN NULL ELSE station_id END AS station_id,
         CASE WHEN connection_time = '' OR lower(connection_time) IN ('nan', 'nat') THEN NULL ELSE connection_time END AS ct,
         CASE WHEN disconnect_time = '' OR lower(disconnect_time) IN ('nan', 'nat') THEN NULL ELSE disconnect_time END AS dt,
         CASE WHEN done_charging_time = '' OR lower(done_charging_time) IN ('nan', 'nat') THEN NULL ELSE done_charging_time END AS nt,
         CASE WHEN kwh_delivered = '' OR lower(kwh_delivered) IN ('nan', 'nat') THEN NULL ELSE kwh_delivered END AS kt,
         CASE WHEN user_inputs = '' OR lower(user_inputs) IN ('nan', 'nat') THEN NULL ELSE user_inputs END AS user_inputs
  FROM s
), typed AS (
  SELECT file_name, line_no, session_id, site_id, user_id, station_id,
         CASE WHEN regexp_full_match(ct, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(ct AS TIMESTAMPTZ)
              WHEN regexp_full_match(ct, '[A-Za-z]{3}, [0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT')
              THEN CAST(try_strptime(substr(ct, 6, 20), '%d %b %Y %H:%M:%S') AS TIMESTAMPTZ) END AS connection_time,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(dt AS TIMESTAMPTZ)
              WHEN regexp_full_match(dt, '[A-Za-z]{3}, [0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT')
              THEN CAST(try_strptime(substr(dt, 6, 20), '%d %b %Y %H:%M:%S') AS TIMESTAMPTZ) END AS disconnect_time,
         CASE WHEN regexp_full_match(nt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(nt AS TIMESTAMPTZ)
              WHEN regexp_full_match(nt, '[A-Za-z]{3}, [0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT')
              THEN CAST(try_strptime(substr(nt, 6, 20), '%d %b %Y %H:%M:%S') AS TIMESTAMPTZ) END AS done_charging_time,
         CASE WHEN regexp_full_match(kt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(kt AS DOUBLE) END AS kwh_delivered,
         user_inputs
  FROM n
)
SELECT *, CAST(connection_time AS DATE) AS connection_date FROM typed
WHERE connection_time IS NOT NULL AND kwh_delivered IS NOT NULL AND kwh_delivered > 0
