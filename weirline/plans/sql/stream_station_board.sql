SELECT
    station_name, observed_at AS last_at, level_m, lag(observed_at) OVER w AS prev_at,
    lag(level_m) OVER w AS prev_level_m,
    max(observed_at) FILTER (rain_mm > 0) OVER w AS last_rain_at,
    date_sub('second', observed_at, max(observed_at) OVER ()) AS silent_s
FROM merged
WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
QUALIFY lead(observed_at) OVER w IS NULL
