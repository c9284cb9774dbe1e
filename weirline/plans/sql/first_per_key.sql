SELECT run_id, station_id, station_name, observed_at, level_m, rain_mm FROM batch WHERE offer_no = 1
