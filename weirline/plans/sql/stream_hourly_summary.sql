SELECT
    station_name, date_trunc('hour', observed_at) AS hour_start, count(*) AS n_readings,
    min(level_m) AS min_level_m, max(level_m) AS max_level_m, avg(level_m) AS mean_level_m,
    sum(rain_mm) AS rain_mm
FROM merged
GROUP BY station_name, hour_start
