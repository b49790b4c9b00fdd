SELECT s.set_id, count(l.property_type)::BIGINT AS selected
FROM filter_sets s LEFT JOIN loaded_listings l
  ON list_contains(s.property_types, l.property_type)
 AND l.price_per_square_meter >= s.min_price_per_sqm
 AND l.price_per_square_meter <= s.max_price_per_sqm
 AND l.scraping_date > s.min_date
GROUP BY s.set_id
