SELECT
    station_name, count(*) AS n_samples, regr_slope(y, x) AS slope_m_per_mm,
    regr_intercept(y, x) AS intercept_m, if(min(y) < max(y), corr(x, y) ** 2, NULL) AS r_squared
FROM (
    SELECT
        d.station_name, round(d.rain_mm + e.rain_mm, 2) AS x,
        round(d.median_level_m - e.median_level_m, 4) AS y
    FROM station_days d
    JOIN station_days e ON e.station_name = d.station_name AND e.observed_date = d.observed_date - 1
)
WHERE x IS NOT NULL
GROUP BY station_name
HAVING n_samples >= 10 AND min(x) < max(x)
