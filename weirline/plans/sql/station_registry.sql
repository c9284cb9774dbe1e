SELECT station_id, station_name, station_order FROM stations
