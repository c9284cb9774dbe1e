SELECT
    station_name, observed_date, min(station_name) OVER alike AS group_name,
    count(*) OVER alike AS group_size, len(series) AS n_readings
FROM (
    SELECT station_name, observed_date, list((observed_at, level_m) ORDER BY observed_at) AS series
    FROM merged
    GROUP BY station_name, observed_date
    HAVING count(*) >= 12 AND count(DISTINCT level_m) >= 3
)
WINDOW alike AS (PARTITION BY series)
QUALIFY group_size > 1
