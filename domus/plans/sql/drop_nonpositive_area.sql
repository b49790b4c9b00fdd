SELECT DISTINCT delivery_seq, living_area FROM listing_rows
WHERE living_area IS NOT NULL AND NOT (living_area <= 0)
