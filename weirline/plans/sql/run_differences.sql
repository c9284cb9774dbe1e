WITH held AS (
    SELECT run_id, station_id, metric, as_of, observed_at, arg_min(measure, row_no) AS measure
    FROM valid_cells JOIN collection_runs USING (run_id)
    GROUP BY ALL
), exports AS (
    SELECT *, lag(run_id) OVER feed AS prev_run_id, lag(as_of) OVER feed AS prev_as_of
    FROM (SELECT DISTINCT run_id, station_id, metric, as_of FROM held)
    WINDOW feed AS (PARTITION BY station_id, metric ORDER BY run_id)
), sides AS (
    SELECT
        e.run_id, station_id, metric,
        max(measure) FILTER (h.run_id = e.run_id) AS newer,
        max(measure) FILTER (h.run_id = prev_run_id) AS older
    FROM exports e JOIN held h USING (station_id, metric)
    WHERE observed_at BETWEEN (e.as_of::DATE - 1)::TIMESTAMP AND prev_as_of
    GROUP BY e.run_id, station_id, metric, observed_at
)
SELECT
    run_id, station_id, metric, prev_run_id,
    count(newer) FILTER (older IS NULL) AS n_added,
    count(older) FILTER (newer IS NULL) AS n_withdrawn,
    count(*) FILTER (newer <> older) AS n_changed,
    count(*) FILTER (newer = older) AS n_same
FROM exports LEFT JOIN sides USING (run_id, station_id, metric)
WHERE prev_run_id IS NOT NULL
GROUP BY ALL
