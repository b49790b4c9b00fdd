SELECT DISTINCT id, price, living_area, stored, expected FROM (
  SELECT id, price, living_area, price_per_square_meter AS stored,
         CAST(printf('%.2f', price / living_area) AS DOUBLE) AS expected
  FROM loaded_listings
  WHERE price IS NOT NULL AND living_area > 0 AND price_per_square_meter IS NOT NULL)
WHERE stored IS DISTINCT FROM expected
