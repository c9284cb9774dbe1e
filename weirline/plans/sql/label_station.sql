SELECT DISTINCT run_id, station_id, metric, row_no, station_name
FROM series_rows JOIN stations USING (station_id)
