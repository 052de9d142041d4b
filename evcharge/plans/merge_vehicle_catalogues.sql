-- Base catalogue merged with the overlay: overlay ranges win when present; new keys have no other specs.
WITH v AS (
  SELECT *, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS b, regexp_replace(model, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(fast_charge_kmh, '^\s+|\s+$', '', 'g') AS f,
         row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                         regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_models
), base AS (
  SELECT b AS brand, m AS model, accel_sec, top_speed_kmh, range_km, efficiency_whkm,
         CASE WHEN f = '-' OR f = '' THEN NULL ELSE TRY_CAST(f AS INTEGER) END AS fast_charge_kmh, price_euro
  FROM v WHERE rn = 1
), o AS (
  SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, regexp_replace(model, '^\s+|\s+$', '', 'g') AS model,
         range_km, row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                      regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_overlay
)
SELECT coalesce(base.brand, o.brand) AS brand, coalesce(base.model, o.model) AS model,
       base.accel_sec, base.top_speed_kmh, CAST(coalesce(o.range_km, base.range_km) AS INTEGER) AS range_km,
       base.efficiency_whkm, base.fast_charge_kmh, base.price_euro, o.brand IS NOT NULL AS in_overlay
FROM base FULL OUTER JOIN (SELECT * FROM o WHERE rn = 1) o ON base.brand = o.brand AND base.model = o.model
