-- Full-charge range per trip from the merged catalogue, the request, or 400 km.
WITH v AS (
  SELECT *, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS b, regexp_replace(model, '^\s+|\s+$', '', 'g') AS m,
         row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                         regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_models
), base AS (SELECT b AS brand, m AS model, range_km FROM v WHERE rn = 1),
o AS (
  SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, regexp_replace(model, '^\s+|\s+$', '', 'g') AS model,
         range_km, row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                      regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_overlay
), cat AS (
  SELECT coalesce(base.brand, o.brand) AS brand, coalesce(base.model, o.model) AS model,
         coalesce(o.range_km, base.range_km) AS range_km
  FROM base FULL OUTER JOIN (SELECT * FROM o WHERE rn = 1) o ON base.brand = o.brand AND base.model = o.model
), t AS (
  SELECT trip_id, vehicle_range_km, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
         regexp_replace(model, '^\s+|\s+$', '', 'g') AS model FROM trip_requests
)
SELECT t.trip_id, coalesce(CAST(cat.range_km AS DOUBLE), t.vehicle_range_km, 400.0) AS range_km,
       CASE WHEN cat.range_km IS NOT NULL THEN 'catalogue' WHEN t.vehicle_range_km IS NOT NULL THEN 'request'
            ELSE 'default' END AS source
FROM t LEFT JOIN cat ON cat.brand = t.brand AND cat.model = t.model
