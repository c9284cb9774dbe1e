WITH hours AS (
    SELECT
        station_name, date_trunc('hour', observed_at) AS hour_at, round(sum(rain_mm), 2) AS rain,
        arg_max(level_m, observed_at) AS closing_m
    FROM merged
    GROUP BY station_name, hour_at
), changes AS (
    SELECT h.station_name, h.hour_at, round(h.closing_m - p.closing_m, 3) AS change
    FROM hours h
    JOIN hours p ON p.station_name = h.station_name AND p.hour_at = h.hour_at - INTERVAL 1 HOUR
)
SELECT
    h.station_name, lag_hours::INT AS lag_hours, count(*) AS n_pairs,
    if(min(rain) < max(rain) AND min(change) < max(change), corr(rain, change), NULL) AS correlation
FROM (SELECT *, unnest(range(13)) AS lag_hours FROM hours WHERE rain IS NOT NULL) h
JOIN changes c ON c.station_name = h.station_name AND c.hour_at = h.hour_at + to_hours(lag_hours)
WHERE abs(change) <= 1
GROUP BY h.station_name, h.lag_hours
HAVING n_pairs >= 48
