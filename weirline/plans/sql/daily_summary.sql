SELECT * FROM station_days
