SELECT
    station_name, window_start, window_start + INTERVAL 24 HOUR AS window_end,
    round(sum(amount), 2) AS rain_mm, count(*) FILTER (amount > 0) AS n_wet
FROM (
    SELECT
        station_name, rain_mm AS amount,
        time_bucket(INTERVAL 6 HOUR, observed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM merged
)
GROUP BY station_name, window_start
HAVING rain_mm >= 50
