WITH compared AS (
    SELECT
        o.*, m.level_m AS old_level_m, m.rain_mm AS old_rain_mm,
        coalesce(abs(o.level_m - m.level_m) > 0.0005, true) AS takes_level,
        coalesce(abs(o.rain_mm - m.rain_mm) > 0.0005, o.rain_mm IS NOT NULL) AS takes_rain
    FROM latest_offers o LEFT JOIN merged m USING (station_name, observed_at)
)
SELECT
    station_name, observed_at, if(old_level_m IS NULL, 'insert', 'update') AS action,
    if(takes_level, level_m, old_level_m) AS level_m,
    if(takes_rain, rain_mm, old_rain_mm) AS rain_mm, old_level_m, old_rain_mm
FROM compared
WHERE takes_level OR takes_rain
