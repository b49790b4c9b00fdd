SELECT * FROM loaded_listings
WHERE living_area > 0 AND NOT isnan(living_area)
  AND price > 0 AND NOT isnan(price)
  AND price_per_square_meter > 0 AND NOT isnan(price_per_square_meter)
