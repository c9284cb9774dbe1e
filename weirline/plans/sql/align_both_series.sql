SELECT
    station_id, observed_at,
    first(measure ORDER BY run_id DESC, row_no) FILTER (metric = 'nivel') AS level_m,
    max(run_id) FILTER (metric = 'nivel') AS level_run_id,
    first(measure ORDER BY run_id DESC, row_no) FILTER (metric = 'chuva') AS rain_mm,
    max(run_id) FILTER (metric = 'chuva') AS rain_run_id
FROM valid_cells
WHERE metric IN ('nivel', 'chuva')
GROUP BY station_id, observed_at
