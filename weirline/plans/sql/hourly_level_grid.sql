WITH steps AS (
    SELECT *, lead(observed_at) OVER w AS next_at, lead(level_m) OVER w AS next_level_m
    FROM merged
    WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
), hours AS (
    SELECT *, date_trunc('hour', observed_at) + to_hours(unnest(range(1, 7))) AS hour_at
    FROM steps
    WHERE next_at <= observed_at + INTERVAL 6 HOUR
)
SELECT station_name, observed_at AS hour_at, level_m, false AS interpolated
FROM merged
WHERE observed_at = date_trunc('hour', observed_at)
UNION ALL
SELECT
    station_name, hour_at,
    level_m + (next_level_m - level_m)
        * epoch(hour_at - observed_at) / epoch(next_at - observed_at),
    true
FROM hours
WHERE hour_at < next_at
