-- Base vehicle catalogue per stripped (brand, model), the greatest line number winning.
WITH v AS (
  SELECT *, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS b, regexp_replace(model, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(fast_charge_kmh, '^\s+|\s+$', '', 'g') AS f,
         row_number() OVER (PARTITION BY regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                         regexp_replace(model, '^\s+|\s+$', '', 'g') ORDER BY line_no DESC) AS rn
  FROM vehicle_models
)
SELECT b AS brand, m AS model, accel_sec, top_speed_kmh, range_km, efficiency_whkm,
       CASE WHEN f = '-' OR f = '' THEN NULL ELSE TRY_CAST(f AS INTEGER) END AS fast_charge_kmh, price_euro
FROM v WHERE rn = 1
