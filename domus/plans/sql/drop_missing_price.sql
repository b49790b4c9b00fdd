WITH priced AS (
  SELECT *, CASE WHEN regexp_full_match(replace(regexp_extract(raw_price, '[0-9](?:[0-9\pZ\t-\r\x{1C}-\x{1F}\x{85}]*[0-9])?', 0), ' ', ''), '[0-9]+')
            THEN CAST(replace(regexp_extract(raw_price, '[0-9](?:[0-9\pZ\t-\r\x{1C}-\x{1F}\x{85}]*[0-9])?', 0), ' ', '') AS DOUBLE) END AS price FROM listing_rows)
SELECT DISTINCT delivery_seq, price FROM priced WHERE price IS NOT NULL
