SELECT
    station_name, min(observed_at) AS start_at, max(observed_at) AS end_at, level_m,
    count(*) AS n_readings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_name ORDER BY observed_at)
            - row_number() OVER (PARTITION BY station_name, level_m ORDER BY observed_at) AS stretch
    FROM merged
)
GROUP BY station_name, level_m, stretch
HAVING n_readings >= 6 AND end_at >= start_at + INTERVAL 12 HOUR
