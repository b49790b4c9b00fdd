SELECT DISTINCT delivery_seq,
       CASE WHEN length(scraping_date) = 8
            THEN substr(scraping_date, 1, 4) || '-' || substr(scraping_date, 5, 2) || '-' || substr(scraping_date, 7, 2)
            ELSE scraping_date END AS scraping_date
FROM listing_rows WHERE scraping_date IS NOT NULL
