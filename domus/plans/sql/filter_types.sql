SELECT * FROM loaded_listings WHERE property_type IN ('apartment', 'house')
