WITH compared AS (
    SELECT
        station_id, run_id, as_of,
        html IS DISTINCT FROM lag(html) OVER (PARTITION BY station_id ORDER BY run_id) AS changed
    FROM landed_pages JOIN collection_runs USING (run_id)
    WHERE metric = 'nivel' AND delivered
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY station_id ORDER BY run_id) AS streak
    FROM compared
)
SELECT
    station_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_pages,
    date_sub('second', arg_min(as_of, run_id), arg_max(as_of, run_id)) AS frozen_seconds
FROM numbered
GROUP BY station_id, streak
HAVING frozen_seconds >= 12 * 3600
