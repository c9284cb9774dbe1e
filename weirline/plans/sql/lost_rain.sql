WITH compared AS (
    SELECT
        *,
        bool_or(metric = 'nivel') OVER (PARTITION BY run_id, station_id, ts_text) AS by_text,
        bool_or(metric = 'nivel') OVER (PARTITION BY run_id, station_id, observed_at) AS by_time
    FROM valid_cells
), observations AS (
    SELECT
        station_id, first(measure ORDER BY run_id, row_no) AS amount,
        NOT bool_or(by_text) AS lost, bool_or(by_time) AS by_time
    FROM compared
    WHERE metric = 'chuva' AND measure >= 0
    GROUP BY station_id, observed_at
)
SELECT
    station_id, count(*) AS n_observations, sum(amount) AS total_mm,
    count(*) FILTER (lost) AS n_lost, coalesce(sum(amount) FILTER (lost), 0) AS lost_mm,
    count(*) FILTER (lost AND by_time) AS n_spelling
FROM observations
GROUP BY station_id
