SELECT * FROM loaded_listings WHERE price_per_square_meter BETWEEN 500 AND 15000
