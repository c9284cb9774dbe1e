WITH held AS (
    SELECT *, (as_of::DATE - 1)::TIMESTAMP AS opens_at
    FROM valid_cells JOIN collection_runs USING (run_id)
), exports AS (
    SELECT DISTINCT station_id, metric, run_id, opens_at, as_of FROM held
), firsts AS (
    SELECT * FROM held
    QUALIFY row_number() OVER (PARTITION BY station_id, metric, observed_at ORDER BY run_id) = 1
), judged AS (
    SELECT
        station_id, metric, observed_at BETWEEN opens_at AND as_of AS inside,
        date_sub('second', observed_at, as_of) AS lag_s,
        EXISTS (
            FROM exports e
            WHERE e.station_id = f.station_id AND e.metric = f.metric AND e.run_id < f.run_id
                AND f.observed_at BETWEEN e.opens_at AND e.as_of
        ) AS late
    FROM firsts f
)
SELECT
    station_id, metric, count(*) FILTER (inside) AS n_inside,
    count(*) FILTER (NOT inside) AS n_outside, count(*) FILTER (inside AND late) AS n_late,
    (list(lag_s ORDER BY lag_s) FILTER (inside))[(n_inside + 1) // 2] AS median_lag_s,
    max(lag_s) FILTER (inside) AS max_lag_s
FROM judged
GROUP BY station_id, metric
