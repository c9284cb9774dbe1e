SELECT station_name, observed_at, level_m, rain_mm, n_merged FROM merged
