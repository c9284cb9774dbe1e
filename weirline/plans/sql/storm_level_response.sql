SELECT
    station_name, start_at, end_at, round(e.rain_mm, 2) AS rain_mm,
    arg_max(level_m, observed_at) FILTER (observed_at < start_at) AS base_level_m,
    max(level_m) FILTER (observed_at >= start_at) AS peak_level_m,
    first(observed_at ORDER BY level_m DESC, observed_at)
        FILTER (observed_at >= start_at) AS peak_at,
    peak_level_m - base_level_m AS rise_m
FROM rain_events e JOIN merged USING (station_name)
WHERE round(e.rain_mm, 2) >= 10
    AND observed_at BETWEEN start_at - INTERVAL 6 HOUR AND end_at + INTERVAL 24 HOUR
GROUP BY station_name, start_at, end_at, e.rain_mm
