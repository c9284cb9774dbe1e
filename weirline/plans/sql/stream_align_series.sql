SELECT
    run_id, station_id, l.row_no AS level_row_no, r.row_no AS rain_row_no, l.observed_at,
    l.measure AS level_m, r.measure AS rain_mm
FROM (FROM valid_cells WHERE metric = 'nivel') l
LEFT JOIN (FROM valid_cells WHERE metric = 'chuva') r USING (run_id, station_id, ts_text)
