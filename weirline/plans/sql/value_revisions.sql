WITH held AS (
    SELECT station_id, metric, observed_at, run_id, arg_min(measure, row_no) AS measure
    FROM valid_cells
    GROUP BY ALL
), versions AS (
    SELECT * FROM held
    QUALIFY measure IS DISTINCT FROM lag(measure)
        OVER (PARTITION BY station_id, metric, observed_at ORDER BY run_id)
)
SELECT
    station_id, metric, observed_at, (row_number() OVER runs)::INT AS version_no, measure,
    run_id AS from_run_id, lead(run_id) OVER runs AS until_run_id
FROM versions
WINDOW runs AS (PARTITION BY station_id, metric, observed_at ORDER BY run_id)
QUALIFY count(*) OVER (PARTITION BY station_id, metric, observed_at) > 1
