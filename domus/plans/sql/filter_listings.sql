SELECT * FROM loaded_listings
WHERE price_per_square_meter BETWEEN 500 AND 15000
  AND property_type IN ('apartment', 'house')
  AND scraping_date > '2020-03-05'
