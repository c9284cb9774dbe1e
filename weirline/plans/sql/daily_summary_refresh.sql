SELECT
    station_name, observed_at::DATE AS observed_date, count(*) AS n_readings,
    count(*) FILTER (added) AS n_added, min(level_m) AS min_level_m, max(level_m) AS max_level_m,
    avg(level_m) AS mean_level_m,
    sum(rain_mm) FILTER (isfinite(rain_mm) AND rain_mm >= 0) AS rain_mm
FROM (
    SELECT station_name, observed_at, level_m, rain_mm, false AS added FROM merged
    UNION ALL
    SELECT *, true FROM inserted WHERE isfinite(level_m)
)
GROUP BY station_name, observed_at::DATE
HAVING n_added > 0
