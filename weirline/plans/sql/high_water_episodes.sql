WITH thresholds AS (
    SELECT station_name, list(level_m ORDER BY level_m)[(95 * count(*) + 99) // 100] AS threshold_m
    FROM merged
    GROUP BY station_name
), compared AS (
    SELECT
        *,
        coalesce(
            lag(level_m) OVER w <= threshold_m
                OR observed_at > lag(observed_at) OVER w + INTERVAL 6 HOUR,
            true
        ) AS begins
    FROM merged JOIN thresholds USING (station_name)
    WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY station_name ORDER BY observed_at) AS episode
    FROM compared
    WHERE level_m > threshold_m
)
SELECT
    station_name, min(observed_at) AS start_at, max(observed_at) AS end_at, count(*) AS n_readings,
    threshold_m, max(level_m) AS peak_level_m,
    first(observed_at ORDER BY level_m DESC, observed_at) AS peak_at
FROM numbered
GROUP BY station_name, threshold_m, episode
HAVING n_readings >= 2
