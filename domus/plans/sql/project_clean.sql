WITH priced AS (
  SELECT *, CASE WHEN regexp_full_match(replace(regexp_extract(raw_price, '[0-9](?:[0-9\pZ\t-\r\x{1C}-\x{1F}\x{85}]*[0-9])?', 0), ' ', ''), '[0-9]+')
            THEN CAST(replace(regexp_extract(raw_price, '[0-9](?:[0-9\pZ\t-\r\x{1C}-\x{1F}\x{85}]*[0-9])?', 0), ' ', '') AS DOUBLE) END AS price FROM listing_rows),
tagged AS (
  SELECT *, CASE WHEN id IS NULL OR raw_price IS NULL OR living_area IS NULL OR property_type IS NULL
                      OR municipality IS NULL OR scraping_date IS NULL THEN 'invalid_field'
                 WHEN price IS NULL THEN 'no_price'
                 WHEN living_area <= 0 THEN 'non_positive_area'
                 WHEN NOT (price > 0 AND living_area > 0 AND NOT isnan(living_area)
                           AND CAST(printf('%.2f', price / living_area) AS DOUBLE) > 0) THEN 'non_positive_measure'
            END AS reject_reason,
         CAST(printf('%.2f', price / living_area) AS DOUBLE) AS ratio,
         CASE WHEN length(scraping_date) = 8
            THEN substr(scraping_date, 1, 4) || '-' || substr(scraping_date, 5, 2) || '-' || substr(scraping_date, 7, 2)
            ELSE scraping_date END AS norm_date
  FROM priced)
SELECT DISTINCT delivery_seq, id, norm_date AS scraping_date, property_type, municipality, price, living_area,
       ratio AS price_per_square_meter
FROM tagged WHERE reject_reason IS NULL
