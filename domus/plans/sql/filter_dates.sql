SELECT * FROM loaded_listings WHERE scraping_date > '2020-03-05'
