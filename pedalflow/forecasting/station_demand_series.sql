SELECT * FROM station_series
