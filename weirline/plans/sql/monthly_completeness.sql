WITH times AS (
    SELECT
        station_name, observed_at, date_trunc('month', observed_at)::DATE AS month_start,
        count(*) AS n, count(*) FILTER (NOT isfinite(level_m)) AS n_bad,
        count(DISTINCT level_m) FILTER (isfinite(level_m)) AS n_levels,
        count(*) FILTER (isfinite(level_m) AND isfinite(rain_mm) AND rain_mm >= 0) AS n_rain
    FROM readings
    GROUP BY station_name, observed_at
)
SELECT
    station_name, month_start, sum(n)::BIGINT AS n_rows, sum(n_bad)::BIGINT AS n_bad_level,
    count(*) FILTER (n_levels > 0) AS n_times, count(*) FILTER (n_levels > 1) AS n_conflicts,
    count(*) FILTER (n_levels > 0 AND n_rain = 0) AS n_no_rain,
    count(DISTINCT observed_at::DATE) FILTER (n_levels > 0) AS n_days,
    count(DISTINCT date_trunc('hour', observed_at)) FILTER (n_levels > 0) AS n_hours,
    n_days / day(last_day(month_start)) AS day_coverage
FROM times
GROUP BY station_name, month_start
