SELECT run_id, station_id, metric, row_no, code_text, ts_text, value_text
FROM typed_cells
WHERE complete
