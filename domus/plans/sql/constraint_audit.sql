SELECT count(*)::BIGINT AS total_rows,
       count_if(id IS NULL)::BIGINT AS null_id,
       count_if(scraping_date IS NULL)::BIGINT AS null_scraping_date,
       count_if(property_type IS NULL)::BIGINT AS null_property_type,
       count_if(municipality IS NULL)::BIGINT AS null_municipality,
       count_if(price IS NULL)::BIGINT AS null_price,
       count_if(living_area IS NULL)::BIGINT AS null_living_area,
       count_if(price_per_square_meter IS NULL)::BIGINT AS null_price_per_square_meter,
       (SELECT count(*) FROM (SELECT id FROM loaded_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS duplicated_ids,
       (count(*) - count(DISTINCT id) - count_if(id IS NULL))::BIGINT AS surplus_rows
FROM loaded_listings
