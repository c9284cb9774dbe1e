SELECT
    run_id, as_of::DATE - 1 AS start_date, as_of::DATE AS end_date, count(observed_at) AS n_stored
FROM collection_runs
LEFT JOIN readings ON observed_at::DATE BETWEEN as_of::DATE - 1 AND as_of::DATE
GROUP BY run_id, as_of
