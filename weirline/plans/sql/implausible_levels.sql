SELECT run_id, station_id, station_name, observed_at, level_m, low_m, high_m
FROM batch JOIN {{level_plausible_range}} USING (station_name)
WHERE level_m NOT BETWEEN low_m - 1 AND high_m + 1
