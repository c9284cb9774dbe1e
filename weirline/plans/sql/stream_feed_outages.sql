SELECT
    station_id, metric, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
    count(*) AS n_failed, recovered_run_id
FROM (
    SELECT *, min(run_id) FILTER (delivered) OVER later AS recovered_run_id
    FROM landed_pages
    WINDOW later AS (PARTITION BY station_id, metric ORDER BY run_id DESC)
)
WHERE NOT delivered
GROUP BY station_id, metric, recovered_run_id
HAVING n_failed >= 2
