SELECT s.set_id, l.*
FROM filter_sets s JOIN loaded_listings l
  ON list_contains(s.property_types, l.property_type)
 AND l.price_per_square_meter >= s.min_price_per_sqm
 AND l.price_per_square_meter <= s.max_price_per_sqm
 AND l.scraping_date > s.min_date
