SELECT
    run_id, station_id, metric, row_no, observed_at, measure,
    CASE
        WHEN NOT complete THEN 'incomplete'
        WHEN observed_at IS NULL THEN 'bad_time'
        WHEN measure IS NULL THEN 'bad_number'
        ELSE 'ok'
    END AS verdict
FROM typed_cells
