SELECT * FROM city_series
