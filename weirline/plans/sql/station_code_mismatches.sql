SELECT
    v.station_id, code_text, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id, station_name AS code_owner
FROM valid_cells v LEFT JOIN stations s ON s.station_id = code_text
WHERE code_text <> v.station_id
GROUP BY v.station_id, code_text, station_name
