SELECT
    station_name, observed_at::DATE AS observed_date, count(*) AS n_source,
    count(*) FILTER (m.level_m IS NULL) AS n_absent,
    count(*) FILTER (abs(o.level_m - m.level_m) > 0.0005) AS n_level_differs,
    count(*) FILTER (abs(o.rain_mm - m.rain_mm) > 0.0005) AS n_rain_differs,
    count(o.rain_mm) FILTER (m.level_m IS NOT NULL AND m.rain_mm IS NULL) AS n_rain_unstored
FROM latest_offers o LEFT JOIN merged m USING (station_name, observed_at)
GROUP BY station_name, observed_at::DATE
