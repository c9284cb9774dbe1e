SELECT
    coalesce(registry_name, station_name) AS station_name, observed_at,
    max(level_m) AS level_m, max(rain_mm) AS rain_mm
FROM merged JOIN {{registry_audit}} USING (station_name)
GROUP BY 1, 2
