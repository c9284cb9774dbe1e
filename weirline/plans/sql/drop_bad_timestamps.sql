SELECT run_id, station_id, metric, row_no, observed_at
FROM typed_cells
WHERE observed_at IS NOT NULL
