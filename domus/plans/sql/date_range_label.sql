SELECT municipality, min(scraping_date) AS earliest, max(scraping_date) AS latest,
       min(scraping_date) || ' to ' || max(scraping_date) AS date_range
FROM loaded_listings
WHERE municipality IS NOT NULL AND scraping_date IS NOT NULL
GROUP BY municipality
