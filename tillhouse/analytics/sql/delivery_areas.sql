SELECT city, state, zip_code FROM valid_sales GROUP BY ALL
