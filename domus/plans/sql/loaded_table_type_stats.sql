SELECT property_type, count(*)::BIGINT AS count,
       CAST(printf('%.2f', avg(price)) AS DOUBLE) AS avg_price,
       CAST(printf('%.2f', avg(living_area)) AS DOUBLE) AS avg_area,
       CAST(printf('%.2f', avg(price_per_square_meter)) AS DOUBLE) AS avg_price_per_sqm,
       CAST(printf('%.2f', min(price_per_square_meter)) AS DOUBLE) AS min_price_per_sqm,
       CAST(printf('%.2f', max(price_per_square_meter)) AS DOUBLE) AS max_price_per_sqm
FROM loaded_listings GROUP BY property_type
